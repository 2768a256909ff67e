-- The latest non-null value of each column per cart row and day.
SELECT cart_id AS id, ds, max(ts_ms) AS ts_ms,
    arg_max(COLUMNS(* EXCLUDE (cart_id, ds, ts_ms, msg_id, arrival_ms)), (ts_ms, msg_id))
FROM cart_updates
GROUP BY cart_id, ds
