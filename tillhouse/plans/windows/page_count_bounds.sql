-- Per ten seconds and page, the views that are at most five seconds late, and all views.
WITH fronts AS (
    SELECT *, max(ts) OVER (ORDER BY msg_id) AS front FROM log_records
)
SELECT $clock(ts - ts % 10000) AS stt, page_id, count(*) FILTER (ts >= front - 5000) AS on_time_ct, count(*) AS view_ct
FROM fronts
WHERE NOT is_launch
GROUP BY ALL
