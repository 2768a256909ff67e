-- The latest version of each order line.
SELECT * EXCLUDE (msg_id)
FROM order_line_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, msg_id DESC) = 1
