-- The valid database changes.
SELECT *, $day(ts_ms) AS day FROM change_messages WHERE reason IS NULL
