-- Each line's first change with the latest SKU change at or before it, else the stored price.
SELECT l.id, l.image['sku_id'] AS sku_id, l.ts_ms, $amount(l.image['order_price']) AS order_price,
    CASE WHEN v.msg_id IS NULL THEN $amount(s.price) WHEN v.op <> 'd' THEN $amount(v.image['price']) END AS list_price,
    v.ts_ms AS version_ms, (order_price - list_price)::DECIMAL(17,2) AS price_gap
FROM changes l
LEFT JOIN changes v ON v.source_table = 'sku_info' AND v.id = l.image['sku_id'] AND v.ts_ms <= l.ts_ms
LEFT JOIN dim_sku_info s ON s.id = l.image['sku_id']
WHERE l.source_table = 'order_detail' AND l.op <> 'd'
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.ts_ms, l.msg_id, v.ts_ms DESC, v.msg_id DESC) = 1
