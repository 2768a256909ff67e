-- The cart inserts and updates as typed lake rows.
SELECT $whole(id) AS cart_id, strftime(day, '%Y%m%d') AS ds, ts_ms, msg_id, arrival_ms,
    $whole(image['is_ordered']) AS is_ordered, $whole(image['sku_num']) AS sku_num,
    $time_field(image['create_time']) AS create_time, image['user_id'] AS user_id,
    $whole(image['sku_id']) AS sku_id, image['sku_name'] AS sku_name,
    $time_field(image['operate_time']) AS operate_time
FROM changes
WHERE source_table = 'cart_info' AND op IN ('c', 'u') AND cart_id IS NOT NULL
