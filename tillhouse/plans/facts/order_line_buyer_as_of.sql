-- Each order line with the user version whose interval holds its time.
SELECT id, l.user_id, ts_ms, split_total_amount, user_level, valid_from_ms AS version_ms
FROM order_detail_fact l
LEFT JOIN user_dimension_history u ON u.user_id = l.user_id
    AND valid_from_ms <= ts_ms AND ts_ms < coalesce(valid_to_ms, 10000000000000)
