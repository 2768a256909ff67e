-- Every page view with the number of its visit among the device's.
SELECT *, sum((coalesce(last_page_id, '') = '')::INT) OVER (PARTITION BY mid ORDER BY ts, msg_id) AS visit_no
FROM page_views
