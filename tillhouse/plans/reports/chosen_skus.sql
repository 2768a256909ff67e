-- The SKUs that each user put in the cart or ordered, with the day on which they first did.
SELECT user_id, sku_id, min($day(ts_ms)) AS day
FROM (SELECT user_id, sku_id, ts_ms FROM cart_add_fact UNION ALL SELECT user_id, sku_id, ts_ms FROM order_detail_fact)
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY user_id, sku_id
