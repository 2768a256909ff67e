-- The users with a graded offence.
SELECT user_id,
    first(consignee ORDER BY ts_ms DESC, order_id DESC) FILTER (violation_grade <> '') AS consignee,
    count(*) AS comment_ct, count(*) FILTER (violation_grade = 'P0') AS p0_ct,
    count(*) FILTER (violation_grade = 'P1') AS p1_ct, if(p0_ct > 0, 'P0', 'P1') AS worst_grade,
    min(ts_ms) FILTER (violation_grade <> '') AS first_ts_ms, max(ts_ms) FILTER (violation_grade <> '') AS last_ts_ms
FROM comment_moderation
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING p0_ct + p1_ct > 0
