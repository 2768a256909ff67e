-- Each phrase consumed from the left, one word or separator at a time.
WITH RECURSIVE lexicon AS (
    SELECT list(DISTINCT word) AS words
    FROM (
        SELECT regexp_extract(unnest(string_split(body, chr(10))), '^[\pZ\s]*([一-龥]+)[\pZ\s]*$', 1) AS word
        FROM word_files
        WHERE object_name LIKE '%.dic'
    )
    WHERE word <> ''
), walk AS (
    SELECT item AS phrase, count(*) AS search_ct, '' AS piece, item AS rest
    FROM page_views
    WHERE item_type = 'keyword' AND item IS NOT NULL
    GROUP BY item
    UNION ALL
    SELECT phrase, search_ct, next_piece, rest[length(next_piece) + 1:]
    FROM (
        SELECT *, coalesce(
            nullif(regexp_extract(rest, '^[A-Za-z0-9]+'), ''),
            list_max(list_filter(words, lambda word: starts_with(rest, word))),
            rest[1]
        ) AS next_piece
        FROM (SELECT *, (SELECT words FROM lexicon) AS words FROM walk WHERE rest <> '')
    )
)
SELECT DISTINCT phrase, lower(piece) AS keyword, search_ct FROM walk WHERE regexp_matches(piece, '[A-Za-z0-9一-龥]')
