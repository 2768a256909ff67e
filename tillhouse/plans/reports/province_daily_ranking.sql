-- Each province's day among the others, and its last seven days.
WITH sold AS (
    SELECT $day(ts_ms) AS day, province_id, count(DISTINCT order_id) AS order_ct,
        $total(split_total_amount) AS order_amount
    FROM order_detail_fact
    GROUP BY ALL
)
SELECT day::VARCHAR AS cur_date, province_id, p.name AS province_name, order_ct, order_amount,
    (SELECT count(*) + 1 FROM sold o WHERE o.day = s.day AND o.order_amount > s.order_amount)::INT AS rank_no,
    order_amount::DOUBLE / (SELECT nullif(sum(order_amount), 0)::DOUBLE FROM sold o WHERE o.day = s.day) AS day_share,
    (
        SELECT sum(order_amount) FROM sold o
        WHERE o.province_id IS NOT DISTINCT FROM s.province_id AND s.day - o.day BETWEEN 0 AND 6
    ) AS amount_7d
FROM sold s LEFT JOIN dim_base_province p ON p.id = province_id
