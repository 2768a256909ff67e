-- Registrations per ten seconds.
SELECT $clock(ts - ts % 10000) AS stt, $clock(ts - ts % 10000 + 10000) AS edt, $day(ts)::VARCHAR AS cur_date,
    count(*) AS register_ct
FROM registrations
GROUP BY ALL
