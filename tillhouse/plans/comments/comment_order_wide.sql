-- Every pair of a comment change and a change of its order within a minute.
SELECT c.msg_id, o.msg_id AS info_msg_id, c.ts_ms, strftime(c.day, '%Y%m%d') AS ds, c.doc ->> '$.source.db' AS db,
    c.source_table, c.doc ->> '$.source.server_id' AS server_id, c.op, $whole(c.id) AS id,
    $whole(c.image['user_id']) AS user_id, $whole(c.image['sku_id']) AS sku_id,
    $whole(c.image['spu_id']) AS spu_id, $whole(o.id) AS order_id, c.image['nick_name'] AS nick_name,
    c.image['appraise'] AS appraise, coalesce(info.dic_name, 'N/A') AS dic_name,
    c.image['comment_txt'] AS comment_txt, $time_field(c.image['create_time']) AS create_time,
    o.op AS info_op, o.ts_ms AS info_tm_ms, o.image['user_id'] AS info_user_id,
    o.image['province_id'] AS info_province_id, o.image['consignee'] AS info_consignee,
    o.image['order_status'] AS info_order_status, o.image['trade_body'] AS info_trade_body,
    $amount(o.image['total_amount']) AS info_total_amount
FROM changes c
JOIN changes o ON o.source_table = 'order_info' AND o.id = c.image['order_id'] AND abs(o.ts_ms - c.ts_ms) <= 60000
LEFT JOIN dim_base_dic ON dic_code = c.image['appraise']
WHERE c.source_table = 'comment_info' AND c.op <> 'd'
