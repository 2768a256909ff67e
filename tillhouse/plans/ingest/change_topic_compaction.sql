-- The current row of every key.
SELECT source_table, id AS row_id, msg_id, op, ts_ms, to_json(image)::VARCHAR AS image FROM live_rows
