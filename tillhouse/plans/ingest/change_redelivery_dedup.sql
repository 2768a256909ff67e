-- The first copy of each payload.
SELECT msg_id, arrival_ms, source_table, id AS row_id, op, ts_ms
FROM changes
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY payload)
