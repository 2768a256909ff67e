-- Each device's bucket and the load of both.
WITH devices AS (
    SELECT mid, count(*) AS record_ct,
        if(lower(mid) = 'mid_00000000000', '9001', printf('%04d', ('0x' || right(md5(mid), 3))::INT % 128)) AS bucket
    FROM log_records
    GROUP BY mid
)
SELECT mid, bucket, record_ct, sum(record_ct) OVER (PARTITION BY bucket)::BIGINT AS bucket_record_ct FROM devices
