-- Each cart addition with the first order line of the next 24 hours.
SELECT msg_id, a.user_id, a.sku_id, a.ts_ms, order_id, l.ts_ms - a.ts_ms AS wait_ms
FROM cart_add_fact a
LEFT JOIN order_detail_fact l ON l.user_id = a.user_id AND l.sku_id = a.sku_id
    AND l.ts_ms BETWEEN a.ts_ms AND a.ts_ms + 86400000
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY l.ts_ms, l.id) = 1
