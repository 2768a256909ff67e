-- Log messages per day of arrival and verdict.
SELECT $day(arrival_ms)::VARCHAR AS cur_date, verdict, count(*) AS message_ct, count(DISTINCT sender) AS sender_ct,
    min(msg_id) AS first_msg_id
FROM log_messages
GROUP BY ALL
