-- Orders and their standing amount per second and province.
SELECT stt, edt, cur_date, province_id, p.name AS province_name, count(DISTINCT order_id) AS order_count,
    $total(split_total_amount * stands::INT) AS order_amount
FROM windowed_versions LEFT JOIN dim_base_province p ON p.id = province_id
GROUP BY ALL
