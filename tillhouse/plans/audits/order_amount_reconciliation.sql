-- Live orders against their live lines.
WITH headers AS (
    SELECT id AS order_id, $amount(image['total_amount']) AS header_amount, true AS has_header
    FROM live_rows
    WHERE source_table = 'order_info'
), sums AS (
    SELECT image['order_id'] AS order_id, count(*) AS all_ct,
        count($amount(image['split_total_amount'])) AS readable_ct, sum($amount(image['split_total_amount'])) AS money
    FROM live_rows
    WHERE source_table = 'order_detail' AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id,
    CASE
        WHEN has_header IS NULL THEN 'no_header'
        WHEN all_ct IS NULL THEN 'no_lines'
        WHEN header_amount IS NULL OR readable_ct < all_ct THEN 'unreadable'
        WHEN header_amount <> money THEN 'mismatch'
    END AS finding,
    header_amount, coalesce(all_ct, 0) AS line_ct, coalesce(money, 0)::DECIMAL(38,2) AS line_amount
FROM headers FULL JOIN sums USING (order_id)
WHERE finding IS NOT NULL
