-- Both topics per ten seconds of arrival.
WITH arrivals AS (
    SELECT 'log_topic' AS topic, arrival_ms AS ms, payload, if(verdict = 'ok', ts, NULL) AS event_ms FROM log_messages
    UNION ALL
    SELECT 'db_topic', arrival_ms, payload, if(reason IS NULL, ts_ms, NULL) FROM change_messages
)
SELECT topic, $clock(ms - ms % 10000) AS stt, $clock(ms - ms % 10000 + 10000) AS edt, $day(ms)::VARCHAR AS cur_date,
    count(*) AS message_ct, coalesce(sum(strlen(payload)), 0)::BIGINT AS byte_ct, count(event_ms) AS usable_ct,
    max(ms - event_ms) AS max_delay_ms
FROM arrivals
GROUP BY ALL
