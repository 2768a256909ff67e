-- The latest change of each payout that its request and its order confirm.
SELECT p.id, o.image['user_id'] AS user_id, o.id AS order_id, p.image['sku_id'] AS sku_id,
    o.image['province_id'] AS province_id, dic_code AS payment_type_code, info.dic_name AS payment_type_name,
    $field_day(p.image['callback_time']) AS date_id, p.image['callback_time'] AS callback_time,
    $whole(r.image['refund_num']) AS refund_num, $amount(p.image['total_amount']) AS refund_amount, p.ts_ms
FROM status_moves p
JOIN status_moves r ON r.source_table = 'order_refund_info' AND r.moved_to = '0705'
    AND r.image['order_id'] = p.image['order_id'] AND r.image['sku_id'] = p.image['sku_id']
    AND abs(r.ts_ms - p.ts_ms) <= 1805000
JOIN status_moves o ON o.source_table = 'order_info' AND o.moved_to = '1006'
    AND o.id = p.image['order_id'] AND abs(o.ts_ms - p.ts_ms) <= 1805000
JOIN dim_base_dic ON dic_code = p.image['payment_type']
WHERE p.source_table = 'refund_payment' AND p.moved_to = '1602'
QUALIFY row_number() OVER (
    PARTITION BY p.id
    ORDER BY p.ts_ms DESC, p.msg_id DESC, r.ts_ms DESC, r.msg_id DESC, o.ts_ms DESC, o.msg_id DESC
) = 1
