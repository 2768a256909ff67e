-- Records behind the front, for three delays.
WITH fronts AS (
    SELECT day, ts,
        coalesce(max(ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), ts) AS front
    FROM log_records
)
SELECT day::VARCHAR AS cur_date, delay_s, count(*) AS record_ct,
    count(*) FILTER (ts < front - delay_s * 1000) AS late_ct,
    count(*) FILTER (ts - ts % 10000 + 10000 <= front - delay_s * 1000) AS lost_ct,
    greatest(max(front - ts), 0) AS max_lag_ms
FROM (SELECT *, unnest([0, 3, 5]) AS delay_s FROM fronts)
GROUP BY ALL
