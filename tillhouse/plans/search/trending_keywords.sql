-- The ten leading words of each hour-long window.
WITH counted AS (
    SELECT start_ms, keyword, count(*) AS keyword_count
    FROM (SELECT keyword, ts - ts % 600000 - 600000 * unnest(range(6)) AS start_ms FROM searched_words)
    GROUP BY ALL
)
SELECT $clock(start_ms) AS stt, $clock(start_ms + 3600000) AS edt,
    row_number() OVER (PARTITION BY start_ms ORDER BY keyword_count DESC, keyword)::INT AS rank_no,
    keyword, keyword_count
FROM counted
QUALIFY rank_no <= 10
