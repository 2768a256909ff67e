-- Each user's day, advanced one funnel step at a time.
WITH RECURSIVE actions AS (
    SELECT list_position(['home', 'good_detail'], page_id) AS step, uid AS user_id, ts FROM page_views
    UNION ALL SELECT 3, user_id, ts_ms FROM cart_add_fact
    UNION ALL SELECT 4, user_id, ts_ms FROM order_detail_fact
    UNION ALL SELECT 5, user_id, ts_ms FROM payment_success_fact
), reached AS (
    SELECT step, user_id, $day(ts) AS day, min(ts) AS ts FROM actions WHERE step = 1 AND user_id <> '' GROUP BY ALL
    UNION ALL
    SELECT a.step, a.user_id, day, min(a.ts)
    FROM reached r
    JOIN actions a ON a.user_id = r.user_id AND a.step = r.step + 1 AND a.ts >= r.ts AND $day(a.ts) = day
    GROUP BY ALL
)
SELECT day::VARCHAR AS cur_date, count(*) FILTER (step = 1) AS home_ct, count(*) FILTER (step = 2) AS detail_ct,
    count(*) FILTER (step = 3) AS cart_ct, count(*) FILTER (step = 4) AS order_ct, count(*) FILTER (step = 5) AS paid_ct
FROM reached
GROUP BY day
