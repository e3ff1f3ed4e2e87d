SELECT 1 AS version, source, location FROM (
    SELECT unnest(['study_registry', 'study_assets', 'participants', 'participant_details', 'known_opt_outs',
                   'adherence_records', 'archive_uploads', 'participant_versions']) AS source, '*' AS location
    UNION SELECT 'study_view_records', view_id FROM resolved_assets WHERE view_id IS NOT NULL
    UNION SELECT 'parquet_records', parquet_folder_id FROM resolved_assets WHERE parquet_folder_id IS NOT NULL
    UNION SELECT 'score_records', score_file_id FROM resolved_assets WHERE score_file_id IS NOT NULL
)
