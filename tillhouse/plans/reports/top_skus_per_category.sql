-- The ten best-selling SKUs per day and top-level category.
WITH sold AS (
    SELECT $day(ts_ms)::VARCHAR AS cur_date, sku_id, coalesce(sum(sku_num), 0)::BIGINT AS unit_ct,
        $total(split_total_amount) AS order_amount
    FROM order_detail_fact
    WHERE sku_id IS NOT NULL
    GROUP BY ALL
)
SELECT cur_date, category1_id,
    row_number() OVER (PARTITION BY cur_date, category1_id ORDER BY order_amount DESC, sku_id)::INT AS rank_no,
    sku_id, sku_name, unit_ct, order_amount
FROM sold LEFT JOIN sku_dimension_flatten USING (sku_id)
QUALIFY rank_no <= 10
