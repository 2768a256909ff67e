-- Sales, refund requests and ratings per trademark.
WITH facts AS (
    SELECT 'line' AS fact, sku_id, user_id, order_id, split_total_amount FROM order_detail_fact
    UNION ALL BY NAME SELECT 'request' AS fact, sku_id, refund_amount FROM refund_request_fact
    UNION ALL BY NAME SELECT 'comment' AS fact, sku_id, appraise FROM comment_fact
), branded AS (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY trademark_id, user_id) AS own_orders
    FROM facts LEFT JOIN sku_dimension_flatten USING (sku_id)
)
SELECT trademark_id, trademark_name, $total(split_total_amount) AS order_amount,
    count(DISTINCT user_id) AS buyer_ct, count(DISTINCT user_id) FILTER (own_orders >= 2) AS repeat_buyer_ct,
    count(*) FILTER (fact = 'request') AS refund_ct, $total(refund_amount) AS refund_amount,
    count(*) FILTER (fact = 'comment') AS comment_ct,
    count(*) FILTER (appraise = '1201') / nullif(comment_ct, 0) AS good_rate
FROM branded
GROUP BY trademark_id, trademark_name
