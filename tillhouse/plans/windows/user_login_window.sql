-- Each user's first login per day, per ten seconds.
WITH firsts AS (
    SELECT day, min(ts) AS ts, day - lag(day) OVER (PARTITION BY uid ORDER BY day) AS absence
    FROM logins
    GROUP BY uid, day
)
SELECT $clock(ts - ts % 10000) AS stt, $clock(ts - ts % 10000 + 10000) AS edt, day::VARCHAR AS cur_date,
    count(*) FILTER (absence >= 8) AS back_ct, count(*) AS uu_ct
FROM firsts
GROUP BY ALL
