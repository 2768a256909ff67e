-- The exact count of every device, ordered SKU and ordering user.
WITH occurrences AS (
    SELECT 'mid' AS kind, mid AS key_value FROM log_records
    UNION ALL SELECT 'sku_id', image['sku_id'] FROM changes WHERE source_table = 'order_detail'
    UNION ALL SELECT 'user_id', image['user_id'] FROM changes WHERE source_table = 'order_info'
)
SELECT kind, key_value, count(*) AS key_ct, sum(key_ct) OVER (PARTITION BY kind)::BIGINT AS total_ct
FROM occurrences
WHERE key_value IS NOT NULL
GROUP BY kind, key_value
