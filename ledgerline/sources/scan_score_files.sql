SELECT study_id, record_id, n_rows FROM scan_score_files
