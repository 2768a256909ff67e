-- Each change under the newest rule that was in force at its time.
SELECT msg_id, c.source_table, c.op, c.ts_ms, sink_table,
    [
        name || '=' || image[name] FOR name IN list_sort(map_keys(image))
        IF image[name] IS NOT NULL AND list_contains(string_split(sink_columns, ','), name)
    ] AS fields
FROM changes c
JOIN rule_changes r ON r.kind = 'fact' AND r.source_table = c.source_table AND r.change_op = c.op
    AND r.ts_ms <= c.ts_ms
QUALIFY seq = max(seq) OVER (PARTITION BY msg_id) AND r.op <> 'd'
