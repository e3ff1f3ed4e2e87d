WITH d AS (
SELECT record_id, instance_guid, study_id, started_on,
       floor((epoch_us(finished_on) - epoch_us(started_on)) / 1000000)::BIGINT AS completion_time_s,
       floor((epoch_us(exported_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS export_delay_s,
       floor((epoch_us(uploaded_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS upload_delay_s,
       floor((epoch_us(created_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS archive_delay_s
FROM L
)
SELECT 'completion_time_s' AS delay, count(completion_time_s)::BIGINT AS n, quantile_cont(completion_time_s, 0.5)::DOUBLE AS median FROM d
UNION ALL SELECT 'export_delay_s', count(export_delay_s)::BIGINT, quantile_cont(export_delay_s, 0.5)::DOUBLE FROM d
UNION ALL SELECT 'upload_delay_s', count(upload_delay_s)::BIGINT, quantile_cont(upload_delay_s, 0.5)::DOUBLE FROM d
UNION ALL SELECT 'archive_delay_s', count(archive_delay_s)::BIGINT, quantile_cont(archive_delay_s, 0.5)::DOUBLE FROM d
