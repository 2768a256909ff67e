-- New cart rows, and updates that raise the quantity.
SELECT msg_id, id, image['user_id'] AS user_id, image['sku_id'] AS sku_id,
    if(op = 'u', $whole(after['sku_num']) - $whole(before['sku_num']), $whole(image['sku_num'])) AS sku_num, ts_ms
FROM changes
WHERE source_table = 'cart_info' AND (op IN ('c', 'r') OR op = 'u' AND sku_num > 0)
