-- Every order line version with its second, and whether no close successor replaces it.
SELECT $clock(ts_ms) AS stt, $clock(ts_ms + 1000) AS edt, $day(ts_ms)::VARCHAR AS cur_date, *,
    coalesce(lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, msg_id) - ts_ms > 10000, true) AS stands
FROM order_line_versions
