-- Each order's statuses without immediate repeats.
WITH steps AS (
    SELECT id, ts_ms, msg_id, image['order_status'] AS status
    FROM changes
    WHERE source_table = 'order_info' AND op <> 'd' AND regexp_full_match(status, '[0-9]+')
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY ts_ms, msg_id)
)
SELECT id AS order_id, to_json(list(status ORDER BY ts_ms, msg_id))::VARCHAR AS trail, count(*)::INT AS step_ct,
    last(status ORDER BY ts_ms, msg_id) AS last_status
FROM steps
GROUP BY id
