-- Every detail change, and its negation if the next follows within ten seconds.
WITH marked AS (
    SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, msg_id) - ts_ms <= 10000 AS is_retracted
    FROM detail_changes
), both_signs AS (
    SELECT *, 1 AS sign FROM marked UNION ALL SELECT *, -1 FROM marked WHERE is_retracted
)
SELECT msg_id, sign, id, order_id, sku_id, ts_ms,
    if(sign = 1, COLUMNS('split_.*'), -COLUMNS('split_.*')) AS '\0'
FROM both_signs
