-- The records that are not app launches.
SELECT * FROM log_records WHERE NOT is_launch
