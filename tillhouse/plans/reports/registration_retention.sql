-- Logins by days since registration.
WITH cohorts AS (
    SELECT uid, $day(ts) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_ct FROM registrations
)
SELECT cohort::VARCHAR AS cohort_date, (day - cohort)::INT AS day_no, cohort_ct, count(DISTINCT uid) AS active_ct,
    active_ct / cohort_ct AS retention
FROM cohorts JOIN logins USING (uid)
WHERE day >= cohort
GROUP BY cohort, day, cohort_ct
