-- Each current user with one figure after another.
WITH spending AS (
    SELECT user_id, category1_id, $total(split_total_amount) AS spent
    FROM order_detail_fact JOIN sku_dimension_flatten USING (sku_id)
    WHERE category1_id IS NOT NULL
    GROUP BY ALL
)
SELECT u.id AS user_id, u.image['user_level'] AS user_level,
    (SELECT count(DISTINCT x.day) FROM logins x WHERE x.uid = u.id) AS login_day_ct,
    (SELECT max(x.day)::VARCHAR FROM logins x WHERE x.uid = u.id) AS last_login_date,
    (
        SELECT count(*) FROM live_rows x
        WHERE x.source_table = 'favor_info' AND x.image['is_cancel'] = '0' AND x.image['user_id'] = u.id
    ) AS favor_ct,
    (SELECT coalesce(sum(x.sku_num), 0)::BIGINT FROM cart_add_fact x WHERE x.user_id = u.id) AS cart_unit_ct,
    (SELECT count(DISTINCT x.order_id) FROM order_detail_fact x WHERE x.user_id = u.id) AS order_ct,
    (SELECT $total(x.split_total_amount) FROM order_detail_fact x WHERE x.user_id = u.id) AS order_amount,
    (SELECT min(x.ts_ms) FROM order_detail_fact x WHERE x.user_id = u.id) AS first_order_ms,
    (SELECT max(x.ts_ms) FROM order_detail_fact x WHERE x.user_id = u.id) AS last_order_ms,
    (
        SELECT first(category1_id ORDER BY spent DESC, category1_id) FROM spending x WHERE x.user_id = u.id
    ) AS top_category1_id,
    (SELECT $total(x.split_payment_amount) FROM payment_success_fact x WHERE x.user_id = u.id) AS paid_amount,
    (SELECT $total(x.refund_amount) FROM refund_paid_fact x WHERE x.user_id = u.id) AS refunded_amount,
    (SELECT count(*) FROM comment_fact x WHERE x.user_id = u.id) AS comment_ct
FROM live_rows u
WHERE u.source_table = 'user_info'
