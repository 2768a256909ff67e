-- The dictionary with its nested fields as columns.
SELECT dic_code AS rk, info.dic_name AS dic_name, info.parent_code AS parent_code FROM dim_base_dic
