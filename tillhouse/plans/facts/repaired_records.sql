-- The log records with the new-visitor flag checked against the device's first record.
SELECT *,
    CASE
        WHEN sent_is_new IS DISTINCT FROM '1' THEN sent_is_new
        WHEN first_value(sent_is_new) OVER w = '1' AND first_value(day) OVER w = day THEN '1'
        ELSE '0'
    END AS is_new
FROM log_records
WINDOW w AS (PARTITION BY mid ORDER BY ts, msg_id)
