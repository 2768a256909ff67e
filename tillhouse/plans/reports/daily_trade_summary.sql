-- The five trade facts by day.
WITH facts AS (
    SELECT 'order' AS fact, ts_ms, order_id, user_id, split_total_amount AS money FROM order_detail_fact
    UNION ALL SELECT 'cancel', ts_ms, order_id, NULL, split_total_amount FROM order_cancel_fact
    UNION ALL SELECT 'paid', ts_ms, order_id, NULL, split_payment_amount FROM payment_success_fact
    UNION ALL SELECT 'request', ts_ms, order_id, NULL, NULL FROM refund_request_fact
    UNION ALL SELECT 'refunded', ts_ms, order_id, NULL, refund_amount FROM refund_paid_fact
)
SELECT $day(ts_ms)::VARCHAR AS cur_date,
    count(DISTINCT order_id) FILTER (fact = 'order') AS order_ct, count(DISTINCT user_id) AS buyer_ct,
    $total(CASE fact WHEN 'order' THEN money END) AS order_amount,
    count(DISTINCT order_id) FILTER (fact = 'cancel') AS cancel_ct,
    $total(CASE fact WHEN 'cancel' THEN money END) AS cancel_amount,
    count(DISTINCT order_id) FILTER (fact = 'paid') AS paid_ct,
    $total(CASE fact WHEN 'paid' THEN money END) AS paid_amount,
    count(DISTINCT order_id) FILTER (fact = 'request') AS refund_request_ct,
    count(DISTINCT order_id) FILTER (fact = 'refunded') AS refunded_ct,
    $total(CASE fact WHEN 'refunded' THEN money END) AS refunded_amount,
    paid_amount - refunded_amount AS net_amount
FROM facts
GROUP BY cur_date
