-- The usable rows of the rule history.
SELECT *, CASE source_type WHEN 'insert' THEN 'c' WHEN 'update' THEN 'u' WHEN 'delete' THEN 'd' END AS change_op
FROM route_config
WHERE kind IN ('dim', 'fact') AND op IN ('r', 'c', 'u', 'd') AND source_table IS NOT NULL AND sink_table IS NOT NULL
