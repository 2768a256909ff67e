-- Every non-empty comma segment, checked against the banned words.
WITH segments AS (
    SELECT comment_id, generate_subscripts(string_split(comment_txt, ','), 1)::INT AS pos,
        unnest(string_split(comment_txt, ',')) AS segment
    FROM live_comments
)
SELECT *, segment IN (SELECT word FROM word_list_load) AS is_listed FROM segments WHERE segment <> ''
