WITH r AS (
    SELECT * FROM L
    WHERE was_completed = 1 AND started_on > TIMESTAMP '2023-03-01 00:00:00'
      AND started_on < (SELECT max(started_on) FROM L) AND study_id IS NOT NULL
),
a AS (SELECT study_id, count(*) AS total, count(*) FILTER (WHERE in_study = 0) AS ms, count(*) FILTER (WHERE in_parquet = 0) AS mp,
             count(*) FILTER (WHERE in_scores = 0) AS mc FROM r GROUP BY study_id)
SELECT study_id, measure, n::BIGINT AS n, 100.0 * n / nullif(total, 0) AS pct FROM (
    SELECT study_id, 'total' AS measure, total AS n, total FROM a
    UNION ALL SELECT study_id, 'missing_study', ms, total FROM a
    UNION ALL SELECT study_id, 'missing_parquet', mp, total FROM a
    UNION ALL SELECT study_id, 'missing_scores', mc, total FROM a
    UNION ALL SELECT study_id, 'extra_parquet', mp - ms, total FROM a
    UNION ALL SELECT study_id, 'extra_scores', mc - mp, total FROM a
)
