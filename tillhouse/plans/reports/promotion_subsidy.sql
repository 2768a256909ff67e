-- Discounts against sales per promotion.
WITH uses AS (
    SELECT *, 'activity' AS kind, activity_id AS promotion_id, split_activity_amount AS discount
    FROM order_detail_fact
    UNION ALL
    SELECT *, 'coupon', coupon_id, split_coupon_amount FROM order_detail_fact
)
SELECT kind, promotion_id, count(*) AS line_ct, count(DISTINCT order_id) AS order_ct,
    coalesce(sum(split_original_amount), 0)::DECIMAL(38,4) AS original_amount, $total(discount) AS reduce_amount,
    reduce_amount::DOUBLE / nullif(original_amount, 0)::DOUBLE AS subsidy_rate
FROM uses
WHERE promotion_id IS NOT NULL
GROUP BY kind, promotion_id
