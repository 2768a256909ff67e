-- The views by a known user that follow the login page or open a visit.
SELECT * FROM page_views WHERE uid <> '' AND coalesce(last_page_id, '') IN ('', 'login')
