-- The updates that take their table's status field from any value to `moved_to`.
SELECT *,
    CASE source_table
        WHEN 'order_info' THEN 'order_status' WHEN 'payment_info' THEN 'payment_status' ELSE 'refund_status'
    END AS status_field,
    after[status_field] AS moved_to
FROM changes
WHERE op = 'u' AND before[status_field] IS NOT NULL
