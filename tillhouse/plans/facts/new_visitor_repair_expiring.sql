-- Each device's records walked one by one.
WITH RECURSIVE steps AS (
    SELECT msg_id, mid, ts, sent_is_new, day, if(sent_is_new = '1', day, day - 1) AS offer,
        row_number() OVER (PARTITION BY mid ORDER BY ts, msg_id) AS step
    FROM log_records
), walk AS (
    SELECT mid, step, ts AS set_ms, offer AS remembered FROM steps WHERE step = 1
    UNION ALL
    SELECT s.mid, s.step, if(ts > set_ms + 10000, ts, set_ms), if(ts > set_ms + 10000, offer, remembered)
    FROM walk w JOIN steps s ON s.mid = w.mid AND s.step = w.step + 1
)
SELECT msg_id, mid, ts, sent_is_new, if(sent_is_new = '1' AND remembered <> day, '0', sent_is_new) AS is_new
FROM steps JOIN walk USING (mid, step)
