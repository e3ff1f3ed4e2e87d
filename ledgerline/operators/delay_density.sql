WITH d AS (
SELECT record_id, instance_guid, study_id, started_on,
       floor((epoch_us(finished_on) - epoch_us(started_on)) / 1000000)::BIGINT AS completion_time_s,
       floor((epoch_us(exported_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS export_delay_s,
       floor((epoch_us(uploaded_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS upload_delay_s,
       floor((epoch_us(created_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS archive_delay_s
FROM L
),
v AS (
    SELECT 'completion_time_s' AS delay, completion_time_s::DOUBLE AS v FROM d WHERE completion_time_s IS NOT NULL
    UNION ALL SELECT 'export_delay_s', export_delay_s::DOUBLE FROM d WHERE export_delay_s IS NOT NULL
    UNION ALL SELECT 'upload_delay_s', upload_delay_s::DOUBLE FROM d WHERE upload_delay_s IS NOT NULL
    UNION ALL SELECT 'archive_delay_s', archive_delay_s::DOUBLE FROM d WHERE archive_delay_s IS NOT NULL
),
s AS (SELECT delay, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo_v, max(v) AS hi_v FROM v GROUP BY delay
      HAVING count(*) >= 2 AND stddev_samp(v) > 0),
h AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS h FROM s),
grid AS (SELECT delay, n, h, p.point::INTEGER AS point,
                (lo_v - 3 * h) + p.point * ((hi_v + 3 * h) - (lo_v - 3 * h)) / 199 AS x
         FROM h, range(200) p(point))
SELECT g.delay, g.point, g.x, sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN v ON g.delay = v.delay
GROUP BY g.delay, g.point, g.x, g.n, g.h
