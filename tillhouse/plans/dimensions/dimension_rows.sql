-- The rows of the synced dimensions, each with its cells as name=value.
SELECT sink_table, row_key, list(column_name || '=' || cell_value ORDER BY column_name) AS fields
FROM dimension_sync
GROUP BY ALL
