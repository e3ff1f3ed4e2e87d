WITH w AS (SELECT (date_trunc('week', started_on)::DATE + 6) AS week_end,
                  100 * avg(was_completed) AS was_completed, 100 * avg(in_archive) AS in_archive, 100 * avg(in_study) AS in_study,
                  100 * avg(in_parquet) AS in_parquet, 100 * avg(in_scores) AS in_scores
           FROM L WHERE was_completed = 1 AND started_on IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM w),
d AS (SELECT c.week_end, w.* EXCLUDE (week_end) FROM cal c LEFT JOIN w ON c.week_end = w.week_end)
SELECT week_end, 'was_completed' AS stage, was_completed::DOUBLE AS rate FROM d
UNION ALL SELECT week_end, 'in_archive', in_archive FROM d
UNION ALL SELECT week_end, 'in_study', in_study FROM d
UNION ALL SELECT week_end, 'in_parquet', in_parquet FROM d
UNION ALL SELECT week_end, 'in_scores', in_scores FROM d
