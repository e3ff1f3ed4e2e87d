SELECT 'participants_in_studies' AS step, count(*)::BIGINT AS n FROM cohort
UNION ALL SELECT 'participants_with_sharing', count(*)::BIGINT FROM eligible
UNION ALL SELECT 'consented_adherence', count(*)::BIGINT FROM consented_adherence
UNION ALL SELECT 'archive_records', count(*)::BIGINT FROM archive_records
UNION ALL SELECT 'reconciled', count(*)::BIGINT FROM reconciled
UNION ALL SELECT 'study_ids', count(*)::BIGINT FROM presence_sets WHERE stage = 'in_study'
UNION ALL SELECT 'parquet_ids', count(*)::BIGINT FROM presence_sets WHERE stage = 'in_parquet'
UNION ALL SELECT 'score_ids', count(*)::BIGINT FROM presence_sets WHERE stage = 'in_scores'
UNION ALL SELECT 'ledger', count(*)::BIGINT FROM ledger
