-- The rows of the six log outputs, without their bodies.
WITH outputs AS (
    SELECT msg_id, 'err' AS target, 0 AS pos, NULL AS item FROM log_records WHERE has_error
    UNION ALL SELECT msg_id, if(is_launch, 'start', 'page'), 0, NULL FROM log_records
    UNION ALL
    SELECT msg_id, 'display', generate_subscripts(doc -> '$.displays[*]', 1), unnest(doc -> '$.displays[*]') ->> 'item'
    FROM page_views
    UNION ALL
    SELECT msg_id, 'action', generate_subscripts(doc -> '$.actions[*]', 1), unnest(doc -> '$.actions[*]') ->> 'item'
    FROM page_views
    UNION ALL SELECT msg_id, 'dirty', 0, NULL FROM log_messages WHERE verdict NOT IN ('ok', 'null_payload')
)
SELECT msg_id, target, pos::INT AS pos, mid, ts, is_new, page_id, o.item
FROM outputs o LEFT JOIN repaired_records USING (msg_id)
