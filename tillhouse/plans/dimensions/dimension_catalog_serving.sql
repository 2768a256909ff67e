-- The rows of every table that the rules leave present.
SELECT sink_table, row_key, coalesce(fields, []) AS fields
FROM dimension_table_lifecycle LEFT JOIN dimension_rows USING (sink_table)
WHERE is_present
