-- Each detail change with the latest order, activity and coupon change within ten seconds.
SELECT d.id, order_id, o.image['user_id'] AS user_id, sku_id, sku_name, o.image['province_id'] AS province_id,
    a.image['activity_id'] AS activity_id, a.image['activity_rule_id'] AS activity_rule_id,
    c.image['coupon_id'] AS coupon_id, $field_day(create_time) AS date_id, create_time, sku_num,
    split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount, d.ts_ms, d.msg_id
FROM detail_changes d
JOIN changes o ON o.source_table = 'order_info' AND o.op <> 'd'
    AND o.id = d.order_id AND abs(o.ts_ms - d.ts_ms) <= 10000
LEFT JOIN changes a ON a.source_table = 'order_detail_activity' AND a.op <> 'd'
    AND a.image['order_detail_id'] = d.id AND a.ts_ms BETWEEN d.ts_ms - 10000 AND d.ts_ms + 10000
LEFT JOIN changes c ON c.source_table = 'order_detail_coupon' AND c.op <> 'd'
    AND c.image['order_detail_id'] = d.id AND c.ts_ms BETWEEN d.ts_ms - 10000 AND d.ts_ms + 10000
QUALIFY row_number() OVER (
    PARTITION BY d.msg_id
    ORDER BY o.ts_ms DESC, o.msg_id DESC, a.ts_ms DESC, a.msg_id DESC, c.ts_ms DESC, c.msg_id DESC
) = 1
