-- The first pair of each order and comment time, graded. Longer words come first in the pattern.
WITH firsts AS (
    SELECT order_id, ts_ms, user_id, info_consignee AS consignee, ds, comment_txt AS msg
    FROM comment_order_wide
    QUALIFY row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY msg_id, info_msg_id) = 1
), contained AS (
    SELECT msg, string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC) AS pattern
    FROM firsts JOIN word_list_load ON contains(msg, word)
    GROUP BY msg
)
SELECT firsts.*, (word IS NOT NULL)::INT AS is_violation,
    CASE WHEN word IS NOT NULL THEN 'P0' WHEN pattern IS NOT NULL THEN 'P1' ELSE '' END AS violation_grade,
    coalesce(word, array_to_string(regexp_extract_all(msg, pattern), ', '), '') AS violation_msg
FROM firsts
LEFT JOIN contained USING (msg)
LEFT JOIN word_list_load ON word = string_split(rtrim(msg, ','), ',')[-1]
