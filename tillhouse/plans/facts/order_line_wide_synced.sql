-- Each order line named from the dimensions as they stand after all changes.
SELECT l.id, l.order_id, l.sku_id, s.sku_name, s.spu_id, p.spu_name, s.tm_id AS trademark_id,
    t.tm_name AS trademark_name, s.category3_id, c3.name AS category3_name, c3.category2_id,
    c2.name AS category2_name, c2.category1_id, c1.name AS category1_name, l.province_id, r.name AS province_name,
    paid.payment_type_code, d.dic_name AS payment_type_name, l.split_total_amount, l.ts_ms
FROM order_detail_fact l
LEFT JOIN payment_success_fact paid ON paid.order_detail_id = l.id
LEFT JOIN merged_dimensions s ON s.source_table = 'sku_info' AND s.id = l.sku_id
LEFT JOIN merged_dimensions p ON p.source_table = 'spu_info' AND p.id = s.spu_id
LEFT JOIN merged_dimensions t ON t.source_table = 'base_trademark' AND t.id = s.tm_id
LEFT JOIN merged_dimensions c3 ON c3.source_table = 'base_category3' AND c3.id = s.category3_id
LEFT JOIN merged_dimensions c2 ON c2.source_table = 'base_category2' AND c2.id = c3.category2_id
LEFT JOIN merged_dimensions c1 ON c1.source_table = 'base_category1' AND c1.id = c2.category1_id
LEFT JOIN merged_dimensions r ON r.source_table = 'base_province' AND r.id = l.province_id
LEFT JOIN merged_dimensions d ON d.source_table = 'base_dic' AND d.id = paid.payment_type_code
