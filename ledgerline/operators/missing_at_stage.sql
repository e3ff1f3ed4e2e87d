SELECT s.stage, l.record_id, l.instance_guid, l.study_id, l.external_id, l.assessment_id, l.started_on, l.app_version, l.os_name
FROM L l, (VALUES ('in_study'), ('in_parquet'), ('in_scores')) s(stage)
WHERE l.was_completed = 1
  AND CASE s.stage WHEN 'in_study' THEN l.in_study = 0
                   WHEN 'in_parquet' THEN l.in_study = 1 AND l.in_parquet = 0
                   ELSE l.in_parquet = 1 AND l.in_scores = 0 END
