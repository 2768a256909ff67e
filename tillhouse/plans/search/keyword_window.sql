-- Searches per word and five seconds.
SELECT $clock(ts - ts % 5000) AS stt, $clock(ts - ts % 5000 + 5000) AS edt,
    strftime($day(ts), '%Y%m%d') AS cur_date, keyword, count(*) AS keyword_count
FROM searched_words
GROUP BY ALL
