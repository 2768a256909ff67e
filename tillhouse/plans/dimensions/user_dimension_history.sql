-- A version from each opening change to the next opening change or delete.
WITH boundaries AS (
    SELECT id, op, ts_ms, msg_id, image, [image['login_name'], image['nick_name'], image['user_level']] AS tracked
    FROM changes
    WHERE source_table = 'user_info'
    WINDOW w AS (PARTITION BY id ORDER BY ts_ms, msg_id)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER w = 'd' OR tracked IS DISTINCT FROM lag(tracked) OVER w
)
SELECT id AS user_id, ts_ms AS valid_from_ms,
    lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, msg_id) AS valid_to_ms,
    image['login_name'] AS login_name, image['nick_name'] AS nick_name, image['user_level'] AS user_level
FROM boundaries
QUALIFY op <> 'd' AND valid_to_ms IS DISTINCT FROM ts_ms
