-- Each line with the latest cancellation of its unpaid order.
SELECT l.id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id,
    $field_day(image['operate_time']) AS date_id, image['operate_time'] AS cancel_time, sku_num,
    split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount, c.ts_ms
FROM order_detail_fact l
JOIN status_moves c ON c.id = l.order_id AND abs(c.ts_ms - l.ts_ms) <= 1805000
WHERE source_table = 'order_info' AND before['order_status'] = '1001' AND moved_to = '1003'
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.ts_ms DESC, c.msg_id DESC) = 1
