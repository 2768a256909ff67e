-- One business time for each change.
WITH fields AS (
    SELECT msg_id, ts_ms, unnest(['operate_time', 'create_time']) AS name,
        unnest([image['operate_time'], image['create_time']]) AS written
    FROM changes
), readings AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(written, '[0-9]{10}') THEN written::BIGINT * 1000
            WHEN length(written) = 10 THEN $time_field(written || ' 00:00:00')
            ELSE $time_field(written)
        END AS ms
    FROM fields
), chosen AS (
    SELECT msg_id, coalesce(max(name) FILTER (ms IS NOT NULL), 'ts_ms') AS taken_from,
        coalesce(arg_max(ms, name), ts_ms) AS event_ms
    FROM readings
    GROUP BY msg_id, ts_ms
)
SELECT *, $clock(event_ms) AS event_time, $day(event_ms)::VARCHAR AS date_id,
    strftime($day(event_ms), '%Y%m%d') AS ds, epoch_ms($day(event_ms)::TIMESTAMP) - 28800000 AS day_start_ms
FROM chosen
