WITH t AS (SELECT * FROM L WHERE was_completed IS NOT NULL),
s AS (SELECT coalesce(sum(was_completed), 0) AS was_completed, coalesce(sum(in_archive), 0) AS in_archive,
             coalesce(sum(in_study), 0) AS in_study, coalesce(sum(in_parquet), 0) AS in_parquet,
             coalesce(sum(in_scores), 0) AS in_scores FROM t)
SELECT stage, position, n::BIGINT AS n, 100.0 * n / nullif(base, 0) AS pct
FROM (
    SELECT 'was_completed' AS stage, 1 AS position, was_completed AS n, was_completed AS base FROM s
    UNION ALL SELECT 'in_archive', 2, in_archive, was_completed FROM s
    UNION ALL SELECT 'in_study', 3, in_study, was_completed FROM s
    UNION ALL SELECT 'in_parquet', 4, in_parquet, was_completed FROM s
    UNION ALL SELECT 'in_scores', 5, in_scores, was_completed FROM s
)
