-- The dimension rules replayed one by one.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY seq) AS step FROM rule_changes WHERE kind = 'dim'
), replay(sink_table, step, is_present, create_ct, drop_ct, created_ms) AS (
    SELECT DISTINCT sink_table, 0::BIGINT, false, 0::BIGINT, 0::BIGINT, NULL::BIGINT FROM steps
    UNION ALL
    SELECT s.sink_table, s.step, op <> 'd',
        create_ct + (op = 'u' OR op IN ('r', 'c') AND NOT is_present)::INT,
        drop_ct + (op IN ('u', 'd') AND is_present)::INT,
        CASE WHEN op = 'd' THEN NULL WHEN op = 'u' OR NOT is_present THEN ts_ms ELSE created_ms END
    FROM replay r JOIN steps s ON s.sink_table = r.sink_table AND s.step = r.step + 1
)
SELECT * EXCLUDE (step) FROM replay QUALIFY step = max(step) OVER (PARTITION BY sink_table)
