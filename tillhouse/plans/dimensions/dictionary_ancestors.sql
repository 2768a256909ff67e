-- Every code's way up, one step at a time.
WITH RECURSIVE climb AS (
    SELECT dic_code, dic_code AS ancestor_code, 0 AS depth, info, [dic_code] AS reached FROM dim_base_dic
    UNION ALL
    SELECT c.dic_code, d.dic_code, depth + 1, d.info, list_append(reached, d.dic_code)
    FROM climb c JOIN dim_base_dic d ON d.dic_code = c.info.parent_code
    WHERE NOT list_contains(reached, d.dic_code)
)
SELECT dic_code, ancestor_code, depth, info.dic_name AS ancestor_name FROM climb
