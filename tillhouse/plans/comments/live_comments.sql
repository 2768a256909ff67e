-- The current comments.
SELECT id AS comment_id, image['comment_txt'] AS comment_txt, image['appraise'] AS appraise
FROM live_rows
WHERE source_table = 'comment_info'
