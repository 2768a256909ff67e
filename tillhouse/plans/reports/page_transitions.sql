-- The moves from page to page at each step of a visit.
WITH steps AS (
    SELECT row_number() OVER w::INT AS step_no, coalesce(page_id, '(unknown)') AS from_page,
        lead(from_page) OVER w AS to_page
    FROM session_views
    WINDOW w AS (PARTITION BY mid, visit_no ORDER BY ts, msg_id)
)
SELECT *, count(*) AS path_ct, path_ct / sum(path_ct) OVER (PARTITION BY step_no, from_page) AS path_share
FROM steps
GROUP BY step_no, from_page, to_page
