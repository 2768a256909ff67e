-- Each user's first cart addition per day, per ten seconds.
WITH firsts AS (
    SELECT min(ts_ms) AS ts FROM cart_add_fact WHERE user_id IS NOT NULL GROUP BY user_id, $day(ts_ms)
)
SELECT $clock(ts - ts % 10000) AS stt, $clock(ts - ts % 10000 + 10000) AS edt, $day(ts)::VARCHAR AS cur_date,
    count(*) AS cart_add_uu_ct
FROM firsts
GROUP BY ALL
