-- One row per visit.
SELECT first(msg_id ORDER BY ts, msg_id) AS session_id, mid,
    first(uid ORDER BY ts, msg_id) FILTER (uid <> '') AS uid, first(ch ORDER BY ts, msg_id) AS ch,
    min(ts) AS start_ts, max(ts) AS end_ts, first(page_id ORDER BY ts, msg_id) AS entry_page,
    last(page_id ORDER BY ts, msg_id) AS exit_page, count(*) AS page_ct,
    coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM session_views
GROUP BY mid, visit_no
