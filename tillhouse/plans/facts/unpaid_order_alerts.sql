-- The orders past their deadline without a payment in time.
WITH created AS (
    SELECT id AS order_id, image['user_id'] AS user_id, $amount(image['total_amount']) AS total_amount,
        ts_ms AS created_ms, ts_ms + 1800000 AS deadline_ms
    FROM changes
    WHERE source_table = 'order_info' AND op = 'c'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms, msg_id) = 1
)
SELECT *, EXISTS (
    SELECT 1 FROM status_moves
    WHERE source_table = 'order_info' AND moved_to = '1003' AND id = order_id AND ts_ms <= deadline_ms
) AS was_cancelled
FROM created
WHERE deadline_ms < (SELECT max(ts_ms) FROM changes) AND NOT EXISTS (
    SELECT 1 FROM status_moves
    WHERE source_table = 'payment_info' AND moved_to = '1602' AND image['order_id'] = order_id
        AND ts_ms BETWEEN created_ms - 5000 AND deadline_ms
)
