-- Page traffic per ten seconds and audience.
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts, msg_id) = 1 AS is_first
    FROM repaired_records
    WHERE NOT is_launch
)
SELECT $clock(ts - ts % 10000) AS stt, $clock(ts - ts % 10000 + 10000) AS edt, day::VARCHAR AS cur_date,
    vc, ch, ar, is_new, count(*) FILTER (is_first) AS uv_ct,
    count(*) FILTER (coalesce(last_page_id, '') = '') AS sv_ct, count(*) AS pv_ct,
    coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM counted
GROUP BY ALL
