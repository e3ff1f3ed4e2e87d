WITH t AS (SELECT * FROM L WHERE was_completed IS NOT NULL),
frames AS (
    SELECT 'beginning' AS time_frame, * FROM t
    UNION ALL SELECT '2023', * FROM t WHERE started_on > TIMESTAMP '2023-01-01 00:00:00'
),
s AS (SELECT f.time_frame, coalesce(sum(was_completed), 0) AS was_completed, coalesce(sum(in_archive), 0) AS in_archive,
             coalesce(sum(in_study), 0) AS in_study, coalesce(sum(in_parquet), 0) AS in_parquet, coalesce(sum(in_scores), 0) AS in_scores
      FROM (SELECT 'beginning' AS time_frame UNION ALL SELECT '2023') f LEFT JOIN frames x ON f.time_frame = x.time_frame
      GROUP BY f.time_frame),
latest AS (SELECT max(started_on) AS latest_started_on FROM t)
SELECT time_frame, stage, n::BIGINT AS n, 100.0 * n / nullif(base, 0) AS pct, (SELECT latest_started_on FROM latest) AS latest_started_on
FROM (
    SELECT time_frame, 'was_completed' AS stage, was_completed AS n, was_completed AS base FROM s
    UNION ALL SELECT time_frame, 'in_archive', in_archive, was_completed FROM s
    UNION ALL SELECT time_frame, 'in_study', in_study, was_completed FROM s
    UNION ALL SELECT time_frame, 'in_parquet', in_parquet, was_completed FROM s
    UNION ALL SELECT time_frame, 'in_scores', in_scores, was_completed FROM s
)
