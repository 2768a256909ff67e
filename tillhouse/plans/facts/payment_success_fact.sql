-- Each line with the latest payment whose window holds it.
SELECT l.id AS order_detail_id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id,
    coupon_id, dic_code AS payment_type_code, info.dic_name AS payment_type_name,
    image['callback_time'] AS callback_time, sku_num, split_original_amount, split_activity_amount,
    split_coupon_amount, split_total_amount AS split_payment_amount, p.ts_ms
FROM order_detail_fact l
JOIN status_moves p ON image['order_id'] = l.order_id AND l.ts_ms BETWEEN p.ts_ms - 1800000 AND p.ts_ms + 5000
JOIN dim_base_dic ON dic_code = image['payment_type']
WHERE source_table = 'payment_info' AND moved_to = '1602'
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY p.ts_ms DESC, p.msg_id DESC) = 1
