SELECT was_completed, in_archive, in_study, in_parquet, in_scores, count(*)::BIGINT AS n
FROM L GROUP BY ALL
