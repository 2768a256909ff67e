-- The looked-up values that their dimension lacks.
WITH uses AS (
    SELECT source_table, ts_ms, image, unnest(CASE source_table
        WHEN 'order_info' THEN ['province_id']
        WHEN 'order_detail' THEN ['sku_id']
        WHEN 'payment_info' THEN ['payment_type']
        WHEN 'order_refund_info' THEN ['refund_type', 'refund_reason_type']
        WHEN 'refund_payment' THEN ['payment_type']
        WHEN 'comment_info' THEN ['appraise']
    END) AS field_name
    FROM changes
)
SELECT
    CASE field_name
        WHEN 'province_id' THEN 'dim_base_province' WHEN 'sku_id' THEN 'dim_sku_info' ELSE 'dim_base_dic'
    END AS dimension,
    image[field_name] AS key_value, source_table, field_name, count(*) AS change_ct,
    min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM uses
WHERE key_value IS NOT NULL AND CASE field_name
    WHEN 'province_id' THEN key_value NOT IN (SELECT id FROM dim_base_province)
    WHEN 'sku_id' THEN key_value NOT IN (SELECT id FROM dim_sku_info)
    ELSE key_value NOT IN (SELECT dic_code FROM dim_base_dic)
END
GROUP BY ALL
