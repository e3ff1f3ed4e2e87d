WITH d AS (
SELECT record_id, instance_guid, study_id, started_on,
       floor((epoch_us(finished_on) - epoch_us(started_on)) / 1000000)::BIGINT AS completion_time_s,
       floor((epoch_us(exported_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS export_delay_s,
       floor((epoch_us(uploaded_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS upload_delay_s,
       floor((epoch_us(created_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS archive_delay_s
FROM L
),
w AS (SELECT (date_trunc('week', started_on)::DATE + 6) AS week_end,
             quantile_cont(completion_time_s, 0.5)::DOUBLE AS completion_time_s, quantile_cont(export_delay_s, 0.5)::DOUBLE AS export_delay_s,
             quantile_cont(upload_delay_s, 0.5)::DOUBLE AS upload_delay_s, quantile_cont(archive_delay_s, 0.5)::DOUBLE AS archive_delay_s
      FROM d WHERE started_on IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM w)
SELECT c.week_end, w.completion_time_s, w.export_delay_s, w.upload_delay_s, w.archive_delay_s
FROM cal c LEFT JOIN w ON c.week_end = w.week_end
