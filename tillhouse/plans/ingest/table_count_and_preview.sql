-- Each table's size and first ten rows.
SELECT source_table, row_number() OVER (PARTITION BY source_table ORDER BY id)::INT AS pos, id AS row_id, ts_ms,
    count(*) OVER (PARTITION BY source_table) AS row_ct
FROM live_rows
QUALIFY pos <= 10
