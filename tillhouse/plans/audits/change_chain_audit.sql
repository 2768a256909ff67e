-- Each distinct change against the previous one of its row.
WITH originals AS (
    SELECT * FROM changes QUALIFY msg_id = min(msg_id) OVER (PARTITION BY payload)
), chained AS (
    SELECT *, lag(msg_id) OVER w AS previous_msg_id, lag(op) OVER w AS previous_op, lag(image) OVER w AS expected
    FROM originals
    WINDOW w AS (PARTITION BY source_table, id ORDER BY ts_ms, msg_id)
)
SELECT msg_id, source_table, id AS row_id, ts_ms,
    CASE
        WHEN op = 'c' AND previous_op <> 'd' THEN 'double_insert'
        WHEN op IN ('r', 'c') THEN NULL
        WHEN previous_op IS NULL THEN 'no_insert'
        WHEN previous_op = 'd' THEN 'after_delete'
        WHEN list_bool_or([
            before[name] IS DISTINCT FROM expected[name]
            FOR name IN list_concat(map_keys(before), map_keys(expected))
        ]) THEN 'before_differs'
    END AS finding,
    previous_msg_id
FROM chained
WHERE finding IS NOT NULL
