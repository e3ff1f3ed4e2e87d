WITH fw AS (
WITH t AS (SELECT *, (date_trunc('week', started_on)::DATE + 6) AS week_end FROM L
           WHERE was_completed IS NOT NULL AND started_on IS NOT NULL),
w AS (SELECT week_end, sum(was_completed) AS was_completed, sum(in_archive) AS in_archive, sum(in_study) AS in_study,
             sum(in_parquet) AS in_parquet, sum(in_scores) AS in_scores FROM t GROUP BY week_end),
cal AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM w),
d AS (SELECT c.week_end, coalesce(w.was_completed, 0) AS was_completed, coalesce(w.in_archive, 0) AS in_archive,
             coalesce(w.in_study, 0) AS in_study, coalesce(w.in_parquet, 0) AS in_parquet, coalesce(w.in_scores, 0) AS in_scores
      FROM cal c LEFT JOIN w ON c.week_end = w.week_end)
SELECT week_end, stage, n::BIGINT AS n, 100.0 * n / nullif(base, 0) AS pct
FROM (
    SELECT week_end, 'was_completed' AS stage, was_completed AS n, was_completed AS base FROM d
    UNION ALL SELECT week_end, 'in_archive', in_archive, was_completed FROM d
    UNION ALL SELECT week_end, 'in_study', in_study, was_completed FROM d
    UNION ALL SELECT week_end, 'in_parquet', in_parquet, was_completed FROM d
    UNION ALL SELECT week_end, 'in_scores', in_scores, was_completed FROM d
)
)
SELECT stage, week_end, n, pct FROM fw WHERE week_end = (SELECT max(week_end) FROM fw)
