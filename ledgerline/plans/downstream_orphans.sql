SELECT p.stage, p.record_id, p.record_id IN (SELECT record_id FROM archive_uploads) AS in_uploads
FROM presence_sets p
WHERE p.record_id NOT IN (SELECT record_id FROM archive_records)
