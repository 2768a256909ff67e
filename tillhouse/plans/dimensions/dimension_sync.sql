-- The latest value of each cell that no later delete removed.
WITH rules AS (
    SELECT * FROM rule_changes WHERE kind = 'dim' QUALIFY seq = max(seq) OVER (PARTITION BY source_table)
), applied AS (
    SELECT sink_table, sink_family, sink_columns, image[sink_row_key] AS row_key, image, c.op, c.ts_ms, msg_id
    FROM changes c JOIN rules r USING (source_table)
    WHERE row_key IS NOT NULL AND (r.op = 'r' OR r.op <> 'd' AND c.ts_ms >= r.ts_ms)
), written AS (
    SELECT *, unnest(string_split(sink_columns, ',')) AS column_name
    FROM applied a
    WHERE op <> 'd' AND NOT EXISTS (
        SELECT 1 FROM applied d
        WHERE d.op = 'd' AND d.sink_table = a.sink_table AND d.row_key = a.row_key
            AND (d.ts_ms, d.msg_id) > (a.ts_ms, a.msg_id)
    )
)
SELECT sink_table, row_key, column_name, sink_family, image[column_name] AS cell_value
FROM written
WHERE cell_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sink_table, row_key, column_name ORDER BY ts_ms DESC, msg_id DESC) = 1
