-- The last message for each source row and change time.
SELECT source_table AS t_name, c.id || '_' || ts_ms AS id, op, doc ->> '$.source.db' AS db_name,
    ts_ms::VARCHAR AS ts, to_json(before)::VARCHAR AS log_before, to_json(after)::VARCHAR AS log_after
FROM changes c
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY source_table, c.id, ts_ms)
