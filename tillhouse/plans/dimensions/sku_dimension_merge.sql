-- The latest non-null value of each column since the SKU's last delete.
WITH writes AS (
    SELECT *, 'r' AS op, -1 AS ts_ms, -1 AS msg_id FROM dim_sku_info
    UNION ALL BY NAME
    SELECT id, image['sku_name'] AS sku_name, image['spu_id'] AS spu_id, image['category3_id'] AS category3_id,
        image['tm_id'] AS tm_id, image['price'] AS price, op, ts_ms, msg_id
    FROM changes
    WHERE source_table = 'sku_info'
), surviving AS (
    SELECT * FROM writes QUALIFY NOT bool_or(op = 'd') OVER (PARTITION BY id ORDER BY ts_ms DESC, msg_id DESC)
)
SELECT id, arg_max(COLUMNS(['sku_name', 'spu_id', 'category3_id', 'tm_id', 'price']), (ts_ms, msg_id))
FROM surviving
GROUP BY id
