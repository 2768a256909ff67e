-- Each order's latest image and the first time of each milestone.
WITH milestones AS (
    SELECT c.id, min(c.ts_ms) FILTER (c.op = 'c') AS created_ms,
        min(c.ts_ms) FILTER (moved_to = '1002') AS paid_ms,
        min(c.ts_ms) FILTER (moved_to = '1003') AS cancelled_ms,
        min(c.ts_ms) FILTER (moved_to = '1004') AS finished_ms,
        min(c.ts_ms) FILTER (moved_to = '1005') AS refund_open_ms,
        min(c.ts_ms) FILTER (moved_to = '1006') AS refunded_ms
    FROM changes c LEFT JOIN status_moves USING (msg_id)
    WHERE c.source_table = 'order_info'
    GROUP BY c.id
)
SELECT id AS order_id, image['user_id'] AS user_id, image['order_status'] AS order_status,
    $amount(image['total_amount']) AS total_amount, op = 'd' AS is_deleted, milestones.* EXCLUDE (id)
FROM changes JOIN milestones USING (id)
WHERE source_table = 'order_info'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, msg_id DESC) = 1
