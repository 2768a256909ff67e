-- Visits per day and channel.
SELECT $day(start_ts)::VARCHAR AS cur_date, ch, count(DISTINCT mid) AS uv_ct, count(*) AS sv_ct,
    sum(page_ct) / sv_ct AS avg_page_ct, sum(dur_sum) / sv_ct AS avg_dur_ms,
    count(*) FILTER (page_ct = 1) / sv_ct AS bounce_rate
FROM visit_sessions
GROUP BY cur_date, ch
