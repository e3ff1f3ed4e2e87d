WITH risk AS (
    SELECT l.study_id, s.stage, l.started_on::DATE AS day,
           CASE s.stage WHEN 'in_study' THEN l.in_study WHEN 'in_parquet' THEN l.in_parquet ELSE l.in_scores END AS flag
    FROM L l, (VALUES ('in_study'), ('in_parquet'), ('in_scores')) s(stage)
    WHERE l.was_completed = 1 AND l.started_on IS NOT NULL
      AND CASE s.stage WHEN 'in_study' THEN true WHEN 'in_parquet' THEN l.in_study = 1 ELSE l.in_parquet = 1 END
),
days AS MATERIALIZED (
    SELECT study_id, stage, day, count(*) AS n, count(*) FILTER (flag = 0) AS lost,
           sum(count(*)) OVER (PARTITION BY study_id, stage ORDER BY day) AS up_to_n,
           sum(count(*) FILTER (flag = 0)) OVER (PARTITION BY study_id, stage ORDER BY day) AS up_to_lost,
           sum(count(*)) OVER (PARTITION BY study_id, stage) AS all_n,
           sum(count(*) FILTER (flag = 0)) OVER (PARTITION BY study_id, stage) AS all_lost
    FROM risk GROUP BY study_id, stage, day
),
periods AS (
    SELECT a.study_id, a.stage, a.day AS first_day, b.day AS last_day, a.all_n, a.all_lost,
           b.up_to_n - a.up_to_n + a.n AS n, b.up_to_lost - a.up_to_lost + a.lost AS n_lost
    FROM days a JOIN days b ON a.study_id = b.study_id AND a.stage = b.stage AND a.day <= b.day
)
SELECT study_id, stage, first_day, last_day, n::BIGINT AS n, n_lost::BIGINT AS n_lost, n_lost - n * all_lost / all_n::DOUBLE AS excess
FROM periods WHERE n_lost * all_n > n * all_lost
QUALIFY row_number() OVER (PARTITION BY study_id, stage ORDER BY n_lost * all_n - n * all_lost DESC, first_day, last_day) = 1
