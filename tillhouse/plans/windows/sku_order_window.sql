-- The standing amounts per second and SKU.
SELECT stt, edt, cur_date, sku_id, s.* EXCLUDE (sku_id),
    coalesce(sum(split_original_amount) FILTER (stands), 0)::DECIMAL(38,4) AS original_amount,
    $total(split_activity_amount * stands::INT) AS activity_reduce_amount,
    $total(split_coupon_amount * stands::INT) AS coupon_reduce_amount,
    $total(split_total_amount * stands::INT) AS order_amount
FROM windowed_versions LEFT JOIN sku_dimension_flatten s USING (sku_id)
GROUP BY ALL
