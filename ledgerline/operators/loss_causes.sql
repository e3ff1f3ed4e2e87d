WITH lost AS (
    SELECT *, CASE WHEN in_archive = 0 THEN 'in_archive' WHEN in_study = 0 THEN 'in_study'
                   WHEN in_parquet = 0 THEN 'in_parquet' WHEN in_scores = 0 THEN 'in_scores' END AS stage
    FROM L WHERE was_completed = 1
),
drops AS (
    SELECT r.instance_guid,
           CASE WHEN r.upload_rank > 1 THEN 'superseded'
                WHEN p.record_id IS NULL THEN 'no_version'
                WHEN p.m_study IS NULL OR p.m_study NOT IN (SELECT study_id FROM tracked) THEN 'untracked_study' END AS reason
    FROM ranked_uploads r LEFT JOIN archive_parsed p ON r.upload_rank = 1 AND r.record_id = p.record_id
)
SELECT stage,
       CASE WHEN stage = 'in_archive' THEN
                CASE WHEN instance_guid IN (SELECT instance_guid FROM archive_records WHERE instance_guid IS NOT NULL) THEN 'external_id_differs'
                     WHEN instance_guid IN (SELECT instance_guid FROM drops WHERE instance_guid IS NOT NULL AND reason = 'no_version') THEN 'no_version'
                     WHEN instance_guid IN (SELECT instance_guid FROM drops WHERE instance_guid IS NOT NULL AND reason = 'untracked_study') THEN 'untracked_study'
                     WHEN instance_guid IN (SELECT instance_guid FROM drops WHERE instance_guid IS NOT NULL AND reason = 'superseded') THEN 'superseded'
                     ELSE 'never_uploaded' END
            WHEN stage = 'in_study' THEN
                CASE WHEN study_id NOT IN (SELECT study_id FROM resolved_assets WHERE view_id IS NOT NULL) THEN 'no_asset'
                     WHEN record_id IN (SELECT record_id FROM study_view_records WHERE record_id IS NOT NULL) THEN 'elsewhere' ELSE 'not_delivered' END
            WHEN stage = 'in_parquet' THEN
                CASE WHEN study_id NOT IN (SELECT study_id FROM resolved_assets WHERE parquet_folder_id IS NOT NULL) THEN 'no_asset'
                     WHEN record_id IN (SELECT recordid FROM parquet_records WHERE recordid IS NOT NULL) THEN 'elsewhere' ELSE 'not_delivered' END
            ELSE
                CASE WHEN study_id NOT IN (SELECT study_id FROM resolved_assets WHERE score_file_id IS NOT NULL) THEN 'no_asset'
                     WHEN record_id IN (SELECT recordid FROM score_records WHERE recordid IS NOT NULL) THEN 'elsewhere' ELSE 'not_delivered' END
       END AS cause,
       instance_guid, record_id, study_id, external_id, assessment_id, started_on
FROM lost WHERE stage IS NOT NULL
