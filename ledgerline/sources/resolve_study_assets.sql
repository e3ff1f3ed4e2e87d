SELECT study_id, project_id, name, view_id, versions_id, parquet_folder_id, score_folder_id, score_file_id FROM resolved_assets
