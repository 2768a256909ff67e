-- Changes per source table on every day from the first to the last.
WITH spans AS (
    SELECT DISTINCT source_table, min(day) OVER () AS first_day, max(day) OVER () AS last_day FROM changes
), grid AS (
    SELECT source_table, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT strftime(day, '%Y%m%d')::INT AS ds, source_table, count(id) AS change_ct, count(DISTINCT id) AS row_ct
FROM grid LEFT JOIN changes USING (source_table, day)
GROUP BY ALL
