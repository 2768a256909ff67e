-- The messages that are no change.
SELECT msg_id, reason, payload FROM change_messages WHERE reason IS NOT NULL
