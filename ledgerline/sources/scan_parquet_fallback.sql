SELECT study_id, record_id, dataset FROM scan_parquet_fallback
