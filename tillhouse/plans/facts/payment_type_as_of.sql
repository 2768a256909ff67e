-- Each payment with the latest dictionary change at or before it, else the stored entry.
SELECT p.msg_id, p.image['order_id'] AS order_id, p.image['payment_type'] AS payment_type_code,
    if(v.msg_id IS NULL, info.dic_name, v.image['dic_name']) AS payment_type_name, p.ts_ms
FROM status_moves p
LEFT JOIN changes v ON v.source_table = 'base_dic' AND v.image['dic_code'] = p.image['payment_type']
    AND v.ts_ms <= p.ts_ms
LEFT JOIN dim_base_dic ON dic_code = p.image['payment_type']
WHERE p.source_table = 'payment_info' AND moved_to = '1602'
QUALIFY row_number() OVER (PARTITION BY p.msg_id ORDER BY v.ts_ms DESC, v.msg_id DESC) = 1
    AND coalesce(v.op <> 'd', dic_code IS NOT NULL)
