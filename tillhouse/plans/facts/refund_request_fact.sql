-- The latest insert of each request that its order confirms.
SELECT r.id, r.image['user_id'] AS user_id, o.id AS order_id, r.image['sku_id'] AS sku_id,
    o.image['province_id'] AS province_id, $field_day(r.image['create_time']) AS date_id,
    r.image['create_time'] AS create_time, t.dic_code AS refund_type_code, t.info.dic_name AS refund_type_name,
    w.dic_code AS refund_reason_type_code, w.info.dic_name AS refund_reason_type_name,
    r.image['refund_reason_txt'] AS refund_reason_txt, $whole(r.image['refund_num']) AS refund_num,
    $amount(r.image['refund_amount']) AS refund_amount, r.ts_ms
FROM changes r
JOIN status_moves o ON o.source_table = 'order_info' AND o.moved_to = '1005'
    AND o.id = r.image['order_id'] AND abs(o.ts_ms - r.ts_ms) <= 1805000
JOIN dim_base_dic t ON t.dic_code = r.image['refund_type']
JOIN dim_base_dic w ON w.dic_code = r.image['refund_reason_type']
WHERE r.source_table = 'order_refund_info' AND r.op = 'c'
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.ts_ms DESC, r.msg_id DESC, o.ts_ms DESC, o.msg_id DESC) = 1
