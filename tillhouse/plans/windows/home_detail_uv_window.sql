-- Each device's first view of the two pages per day, per ten seconds.
WITH firsts AS (
    SELECT day, page_id, min(ts) AS ts
    FROM page_views
    WHERE page_id IN ('home', 'good_detail')
    GROUP BY mid, day, page_id
)
SELECT $clock(ts - ts % 10000) AS stt, $clock(ts - ts % 10000 + 10000) AS edt, day::VARCHAR AS cur_date,
    count(*) FILTER (page_id = 'home') AS home_uv_ct, count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
FROM firsts
GROUP BY ALL
