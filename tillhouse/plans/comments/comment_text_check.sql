-- Three checks and the display form of each comment.
SELECT comment_id, coalesce(comment_txt, '') = '' AS is_empty,
    NOT regexp_matches(coalesce(comment_txt, ''), '[^\x00-\x20]') AS is_blank,
    regexp_full_match(
        coalesce(comment_txt, ''),
        '[\x{4e00}-\x{9fa5}A-Za-z0-9\[\]\-_+{}:<>`?!~@#$%^&*()"：“—·、，。；‘【】！￥…（）]+'
    ) AS is_allowed,
    length(comment_txt)::INT AS char_ct,
    if(regexp_matches(comment_txt, '^[a-z]'), upper(comment_txt[1]) || comment_txt[2:], comment_txt) AS display_txt
FROM live_comments
