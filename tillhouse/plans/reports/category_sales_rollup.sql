-- Daily sales at four depths.
WITH placed AS (
    SELECT *, $day(ts_ms)::VARCHAR AS cur_date FROM order_detail_fact LEFT JOIN sku_dimension_flatten USING (sku_id)
)
SELECT cur_date, (3 - grouping(category1_id) - grouping(category2_id) - grouping(category3_id))::INT AS depth,
    category1_id, category2_id, category3_id, count(*) AS line_ct, count(DISTINCT order_id) AS order_ct,
    count(DISTINCT user_id) AS buyer_ct, $total(split_total_amount) AS order_amount
FROM placed
GROUP BY cur_date, ROLLUP (category1_id, category2_id, category3_id)
