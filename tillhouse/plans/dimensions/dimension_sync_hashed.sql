-- The latest value of each field under the start-up rules.
WITH rules AS (
    SELECT * FROM rule_changes WHERE kind = 'dim' AND op = 'r' QUALIFY seq = max(seq) OVER (PARTITION BY source_table)
), written AS (
    SELECT sink_table, md5(image[sink_row_key]) AS row_key, unnest(map_keys(image)) AS column_name, image,
        c.ts_ms, msg_id
    FROM changes c JOIN rules USING (source_table)
    WHERE c.op <> 'd' AND row_key IS NOT NULL
)
SELECT sink_table, row_key, column_name, coalesce(image[column_name], 'null') AS cell_value
FROM written
QUALIFY row_number() OVER (PARTITION BY sink_table, row_key, column_name ORDER BY ts_ms DESC, msg_id DESC) = 1
