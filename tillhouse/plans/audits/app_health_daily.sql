-- Launches and errors per day and version.
WITH coded AS (
    SELECT *, doc ->> '$.err.error_code' AS code, count(*) OVER (PARTITION BY day, vc, code) AS code_ct,
        $whole(doc ->> '$.start.loading_time') AS loading_ms
    FROM log_records
)
SELECT day::VARCHAR AS cur_date, vc, count(*) AS record_ct, count(*) FILTER (is_launch) AS launch_ct,
    sum(loading_ms) / count(loading_ms) AS avg_loading_ms, count(*) FILTER (has_error) AS error_ct,
    count(DISTINCT mid) FILTER (has_error) AS error_device_ct, error_ct / record_ct AS error_rate,
    first(code ORDER BY code_ct DESC, code) FILTER (code IS NOT NULL) AS top_error_code
FROM coded
GROUP BY day, vc
