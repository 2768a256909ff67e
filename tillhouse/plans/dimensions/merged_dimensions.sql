-- The stored dimensions with all changes applied: the latest non-null value of each column since the last delete.
WITH stored AS (
    SELECT 'sku_info' AS source_table, * FROM dim_sku_info
    UNION ALL BY NAME SELECT 'spu_info' AS source_table, * FROM dim_spu_info
    UNION ALL BY NAME SELECT 'base_trademark' AS source_table, * FROM dim_base_trademark
    UNION ALL BY NAME SELECT 'base_category3' AS source_table, * FROM dim_base_category3
    UNION ALL BY NAME SELECT 'base_category2' AS source_table, * FROM dim_base_category2
    UNION ALL BY NAME SELECT 'base_category1' AS source_table, * FROM dim_base_category1
    UNION ALL BY NAME SELECT 'base_province' AS source_table, * FROM dim_base_province
    UNION ALL BY NAME SELECT 'base_dic' AS source_table, dic_code AS id, info.dic_name FROM dim_base_dic
), writes AS (
    SELECT *, 'r' AS op, -1 AS ts_ms, -1 AS msg_id FROM stored
    UNION ALL BY NAME
    SELECT source_table, id, op, ts_ms, msg_id, image['sku_name'] AS sku_name, image['spu_id'] AS spu_id,
        image['spu_name'] AS spu_name, image['tm_id'] AS tm_id, image['tm_name'] AS tm_name, image['name'] AS name,
        image['category3_id'] AS category3_id, image['category2_id'] AS category2_id,
        image['category1_id'] AS category1_id, image['dic_name'] AS dic_name
    FROM changes
), surviving AS (
    SELECT * FROM writes
    QUALIFY NOT bool_or(op = 'd') OVER (PARTITION BY source_table, id ORDER BY ts_ms DESC, msg_id DESC)
)
SELECT source_table, id, arg_max(COLUMNS(* EXCLUDE (source_table, id, op, ts_ms, msg_id)), (ts_ms, msg_id))
FROM surviving
GROUP BY source_table, id
