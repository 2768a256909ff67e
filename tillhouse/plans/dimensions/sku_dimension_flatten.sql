-- Each SKU with all that it points to.
SELECT s.id AS sku_id, sku_name, spu_id, spu_name, s.tm_id AS trademark_id, tm_name AS trademark_name,
    s.category3_id, c3.name AS category3_name, category2_id, c2.name AS category2_name,
    category1_id, c1.name AS category1_name
FROM dim_sku_info s
LEFT JOIN dim_spu_info p ON p.id = s.spu_id
LEFT JOIN dim_base_trademark t ON t.id = s.tm_id
LEFT JOIN dim_base_category3 c3 ON c3.id = s.category3_id
LEFT JOIN dim_base_category2 c2 ON c2.id = c3.category2_id
LEFT JOIN dim_base_category1 c1 ON c1.id = c2.category1_id
