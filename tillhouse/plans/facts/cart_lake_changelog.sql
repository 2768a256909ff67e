-- Each version of a lake row, merged anew from all that had arrived by then, against the version before it.
WITH minutes AS (
    SELECT DISTINCT cart_id, ds, (arrival_ms // 60000 + 1) * 60000 AS version_ms FROM cart_updates
), versions AS (
    SELECT version_ms, cart_id AS id, ds, max(ts_ms) AS ts_ms,
        arg_max(COLUMNS(* EXCLUDE (cart_id, ds, version_ms, ts_ms, msg_id, arrival_ms)), (ts_ms, msg_id))
    FROM minutes JOIN cart_updates USING (cart_id, ds)
    WHERE arrival_ms < version_ms
    GROUP BY version_ms, cart_id, ds
), states AS (
    SELECT version_ms, id, ds, struct_pack(*COLUMNS(* EXCLUDE (version_ms))) AS later FROM versions
), steps AS (
    SELECT version_ms, later, lag(later) OVER (PARTITION BY id, ds ORDER BY version_ms) AS earlier
    FROM states
    QUALIFY later IS DISTINCT FROM earlier
)
SELECT version_ms, if(earlier IS NULL, '+I', '+U') AS row_kind, later.* FROM steps
UNION ALL
SELECT version_ms, '-U', earlier.* FROM steps WHERE earlier IS NOT NULL
