-- Every field that a table ever fills, looked up in all of that table's changes.
WITH sent AS (
    SELECT source_table, unnest(map_keys(image)) AS field_name, unnest(map_values(image)) AS content FROM changes
), known AS (
    SELECT DISTINCT source_table, field_name FROM sent WHERE content IS NOT NULL
)
SELECT source_table, field_name, count(*) AS change_ct, count(image[field_name]) AS filled_ct,
    count(*) FILTER (op = 'u' AND before[field_name] IS DISTINCT FROM image[field_name]) AS modified_ct,
    max(length(image[field_name]))::INT AS max_length
FROM known JOIN changes USING (source_table)
GROUP BY ALL
