WITH m AS (
    SELECT DISTINCT study_id, user_id, date_trunc('month', started_on)::DATE AS month FROM consented_adherence WHERE started_on IS NOT NULL
),
people AS (SELECT study_id, user_id, min(month) AS first FROM m GROUP BY study_id, user_id),
cohorts AS (SELECT study_id, first, count(*) AS n_cohort FROM people GROUP BY study_id, first),
grid AS (
    SELECT c.*, k.months_since
    FROM cohorts c, LATERAL (SELECT unnest(range(0, date_diff('month', c.first, (SELECT max(month) FROM m)) + 1)) AS months_since) k
),
seen AS (
    SELECT p.study_id, p.first, date_diff('month', p.first, m.month) AS months_since, count(*) AS n
    FROM people p JOIN m ON p.study_id = m.study_id AND p.user_id = m.user_id GROUP BY ALL
)
SELECT g.study_id, last_day(g.first) AS cohort_end, g.months_since::INT AS months_since, g.n_cohort::BIGINT AS n_cohort,
       coalesce(s.n, 0)::BIGINT AS n_active, 100.0 * coalesce(s.n, 0) / g.n_cohort AS pct
FROM grid g LEFT JOIN seen s ON g.study_id = s.study_id AND g.first = s.first AND g.months_since = s.months_since
