-- The newest row of each rule, unless it is a delete.
WITH newest AS (
    SELECT *, string_split(coalesce(sink_columns, ''), ',') AS listed
    FROM rule_changes
    QUALIFY seq = max(seq) OVER (PARTITION BY kind, source_table, source_type)
)
SELECT kind, source_table, source_type, change_op, sink_table, sink_family, sink_row_key,
    list_filter(listed, lambda name, place: name <> '' AND list_position(listed, name) = place) AS column_names,
    ts_ms AS since_ms
FROM newest
WHERE op <> 'd'
