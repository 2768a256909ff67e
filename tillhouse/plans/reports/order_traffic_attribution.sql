-- Each order with the latest of all its buyer's page views, and searches, in the day before it.
WITH placed AS (
    SELECT order_id, first(user_id ORDER BY ts_ms, id) AS user_id, min(ts_ms) AS ts_ms,
        $total(split_total_amount) AS order_amount
    FROM order_detail_fact
    GROUP BY order_id
), views AS (
    SELECT uid, ts, msg_id, item, item_type = 'keyword' AND last_page_id IN ('search', 'home') AS is_search,
        first_value(msg_id) OVER visit AS session_id, first_value(ch) OVER visit AS ch,
        first_value(page_id) OVER visit AS entry_page
    FROM session_views
    WINDOW visit AS (PARTITION BY mid, visit_no ORDER BY ts, msg_id)
)
SELECT placed.*, last(session_id ORDER BY ts, msg_id) AS session_id, last(ch ORDER BY ts, msg_id) AS ch,
    last(entry_page ORDER BY ts, msg_id) AS entry_page, max(ts) AS touch_ts,
    last(item ORDER BY ts, msg_id) FILTER (is_search AND item IS NOT NULL) AS phrase
FROM placed LEFT JOIN views ON uid = user_id AND uid <> '' AND ts BETWEEN ts_ms - 86400000 AND ts_ms
GROUP BY ALL
