-- Every banned word with its hits in the live comments. Longer words come first in the pattern.
WITH hits AS (
    SELECT id, image['user_id'] AS user_id,
        unnest(regexp_extract_all(
            image['comment_txt'], string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC)
        )) AS hit
    FROM live_rows JOIN word_list_load ON contains(image['comment_txt'], word)
    WHERE source_table = 'comment_info'
    GROUP BY id, image
)
SELECT word, count(id) AS hit_ct, count(DISTINCT id) AS comment_ct, count(DISTINCT user_id) AS user_ct
FROM word_list_load LEFT JOIN hits ON hit = word
GROUP BY word
