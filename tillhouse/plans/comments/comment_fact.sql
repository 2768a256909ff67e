-- The latest change of each comment that has a known rating.
SELECT id, image['user_id'] AS user_id, image['sku_id'] AS sku_id, dic_code AS appraise,
    info.dic_name AS appraise_name, image['comment_txt'] AS comment_txt, op, ts_ms
FROM changes JOIN dim_base_dic ON dic_code = image['appraise']
WHERE source_table = 'comment_info' AND op <> 'd'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, msg_id DESC) = 1
