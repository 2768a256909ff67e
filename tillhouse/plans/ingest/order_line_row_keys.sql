-- Three row keys for each live order line.
WITH items AS (
    SELECT id, coalesce(image['sku_id'], '') AS sku_id, coalesce(image['order_id'], '') AS order_id
    FROM live_rows
    WHERE source_table = 'order_detail'
)
SELECT id, sku_id || '_' || order_id || '_' || id AS plain_key, md5(sku_id) || order_id || id AS spread_key,
    md5(plain_key) AS hashed_key
FROM items
