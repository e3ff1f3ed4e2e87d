SELECT record_id, instance_guid, study_id, started_on,
       floor((epoch_us(finished_on) - epoch_us(started_on)) / 1000000)::BIGINT AS completion_time_s,
       floor((epoch_us(exported_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS export_delay_s,
       floor((epoch_us(uploaded_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS upload_delay_s,
       floor((epoch_us(created_on) - epoch_us(finished_on)) / 1000000)::BIGINT AS archive_delay_s
FROM L
