-- Every log payload with the folder of its event day.
WITH times AS (
    SELECT msg_id, payload, coalesce(doc ->> 'ts', '0') AS written,
        CASE WHEN doc IS NOT NULL AND regexp_full_match(written, '[0-9]{1,13}') THEN written::BIGINT END AS number,
        CASE WHEN number < 10000000000 THEN number * 1000 ELSE number END AS ms
    FROM log_messages
    WHERE payload IS NOT NULL
)
SELECT msg_id, coalesce('day=' || strftime($day(ms), '%Y%m%d'), 'error_bucket') AS bucket, payload FROM times
