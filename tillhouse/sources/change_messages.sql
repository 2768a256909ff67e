-- Every message of the change topic with the reason why it is no change, if any.
WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
            THEN regexp_replace(payload, '([^\\]":\s*)(-?\d+[.eE][-+.eE\d]+)', '\1"\2"', 'g')::JSON
        END AS doc
    FROM db_topic
), envelopes AS (
    SELECT *, doc ->> '$.source.table' AS source_table, doc ->> 'op' AS op, $millis(doc ->> 'ts_ms') AS ts_ms,
        json_transform(doc -> 'before', '"MAP(VARCHAR, VARCHAR)"') AS before,
        json_transform(doc -> 'after', '"MAP(VARCHAR, VARCHAR)"') AS after
    FROM documents
)
SELECT *, CASE WHEN cardinality(after) > 0 THEN after ELSE before END AS image,
    coalesce(image['id'], image['dic_code']) AS id,
    CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN doc IS NULL THEN 'not_object'
        WHEN source_table <> '' AND op IN ('r', 'c', 'u', 'd') AND ts_ms IS NOT NULL AND id IS NOT NULL THEN NULL
        WHEN (doc ->> 'ddl') IS NOT NULL THEN 'schema_change'
        WHEN coalesce(source_table, '') = '' THEN 'no_table'
        WHEN coalesce(op, '') NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
        WHEN ts_ms IS NULL THEN 'bad_ts'
        ELSE 'no_id'
    END AS reason
FROM envelopes
