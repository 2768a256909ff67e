-- The first insert of each user.
SELECT id AS uid, min(ts_ms) AS ts FROM changes WHERE source_table = 'user_info' AND op = 'c' GROUP BY id
