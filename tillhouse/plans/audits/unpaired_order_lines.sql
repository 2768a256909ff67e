-- The detail ids that the order line fact lacks, with the distance to their order's nearest change.
SELECT d.id, last(order_id ORDER BY d.ts_ms, d.msg_id) AS order_id, max(d.ts_ms) AS ts_ms,
    min(abs(o.ts_ms - d.ts_ms)) AS gap_ms
FROM detail_changes d
LEFT JOIN changes o ON o.source_table = 'order_info' AND o.op <> 'd' AND o.id = d.order_id
WHERE d.id NOT IN (SELECT id FROM order_detail_fact)
GROUP BY d.id
