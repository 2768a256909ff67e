-- The product tables as snapshot envelopes, then every change.
WITH stored AS (
    SELECT 'sku_info' AS source_table, id, to_json(t) AS content FROM dim_sku_info t
    UNION ALL SELECT 'spu_info', id, to_json(t) FROM dim_spu_info t
    UNION ALL SELECT 'base_trademark', id, to_json(t) FROM dim_base_trademark t
)
SELECT source_table, id AS row_id, NULL::BIGINT AS msg_id, 'r' AS op, 1740150000000 AS ts_ms,
    json_object(
        'before', NULL, 'after', content, 'source', json_object('table', source_table), 'op', op, 'ts_ms', ts_ms
    )::VARCHAR AS payload
FROM stored
UNION ALL
SELECT source_table, id, msg_id, op, ts_ms, payload FROM changes
