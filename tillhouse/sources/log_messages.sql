-- Every log message with its verdict.
WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
            THEN regexp_replace(payload, '([^\\]":\s*)(-?\d+[.eE][-+.eE\d]+)', '\1"\2"', 'g')::JSON
        END AS doc
    FROM log_topic
)
SELECT *, doc ->> '$.common.mid' AS mid, $millis(doc ->> 'ts') AS ts,
    CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN doc IS NULL THEN 'not_object'
        WHEN coalesce(mid, '') = '' THEN 'no_mid'
        WHEN ts IS NULL THEN 'bad_ts'
        ELSE 'ok'
    END AS verdict
FROM documents
