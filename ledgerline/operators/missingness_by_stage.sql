-- Defaults: completed rows started after 2023-03-01 and before the latest start.
WITH rows_in_range AS (
    SELECT * FROM L
    WHERE was_completed = 1 AND started_on > TIMESTAMP '2023-03-01 00:00:00'
      AND started_on < (SELECT max(started_on) FROM L)
),
at_risk AS (
    SELECT 'in_study' AS stage, in_study AS flag, * FROM rows_in_range
    UNION ALL SELECT 'in_parquet', in_parquet, * FROM rows_in_range WHERE in_study = 1
    UNION ALL SELECT 'in_scores', in_scores, * FROM rows_in_range WHERE in_parquet = 1
),
long AS (
    SELECT stage, flag, unnest([
            {'variable': 'was_completed', 'category': was_completed::VARCHAR},
            {'variable': 'assessment_id', 'category': assessment_id::VARCHAR},
            {'variable': 'study_id', 'category': study_id::VARCHAR},
            {'variable': 'app_version', 'category': app_version::VARCHAR},
            {'variable': 'assessment_revision', 'category': assessment_revision::VARCHAR},
            {'variable': 'client_time_zone', 'category': client_time_zone::VARCHAR},
            {'variable': 'declined', 'category': declined::VARCHAR},
            {'variable': 'device_name', 'category': device_name::VARCHAR},
            {'variable': 'languages', 'category': languages::VARCHAR},
            {'variable': 'os_name', 'category': os_name::VARCHAR},
            {'variable': 'os_version', 'category': os_version::VARCHAR},
            {'variable': 'schedule_guid', 'category': schedule_guid::VARCHAR},
            {'variable': 'session_guid', 'category': session_guid::VARCHAR},
            {'variable': 'session_instance_guid', 'category': session_instance_guid::VARCHAR},
            {'variable': 'session_instance_start_day', 'category': session_instance_start_day::VARCHAR},
            {'variable': 'session_start_event_id', 'category': session_start_event_id::VARCHAR}
        ]) AS e
    FROM at_risk
),
contingency AS (
    SELECT stage, e.variable AS variable, e.category AS category,
           count(*) FILTER (WHERE flag = 0)::BIGINT AS missing,
           count(*) FILTER (WHERE flag = 1)::BIGINT AS present
    FROM long WHERE e.category IS NOT NULL
    GROUP BY ALL
),
kept AS (SELECT * FROM contingency WHERE missing + present > 10),
supported AS (
    SELECT k.* FROM kept k
    JOIN (SELECT stage, variable FROM kept GROUP BY ALL HAVING sum(missing) > 0 AND sum(present) > 0) v
      USING (stage, variable)
),
margins AS (
    SELECT stage, variable, count(*) AS k, sum(missing) AS cm, sum(present) AS cp, sum(missing) + sum(present) AS g
    FROM supported GROUP BY ALL
),
cells AS (
    SELECT s.*, m.k, (s.missing + s.present) * m.cm / m.g AS em, (s.missing + s.present) * m.cp / m.g AS ep
    FROM supported s JOIN margins m USING (stage, variable)
),
stat AS (
    SELECT stage, variable,
           sum(CASE WHEN k = 2
                    THEN greatest(abs(missing - em) - 0.5, 0) ** 2 / em + greatest(abs(present - ep) - 0.5, 0) ** 2 / ep
                    ELSE (missing - em) ** 2 / em + (present - ep) ** 2 / ep END) AS raw
    FROM cells GROUP BY ALL
),
chi AS (
    SELECT m.stage, m.variable, m.k::INTEGER AS n_categories,
           (CASE WHEN m.k > 1 THEN s.raw ELSE 0 END)::DOUBLE AS statistic,
           greatest(m.k - 1, 0)::INTEGER AS dof
    FROM margins m JOIN stat s USING (stage, variable)
),
series AS (
    SELECT c.stage, c.variable,
           sum(exp((c.dof / 2.0 + t.n) * ln(c.statistic / 2.0) - c.statistic / 2.0 - lgamma(c.dof / 2.0 + t.n + 1))) AS lower_p
    FROM chi c, range(0, 200000) t(n)
    WHERE c.dof > 0 AND c.statistic > 0
      AND t.n <= c.statistic / 2.0 + 10 * sqrt(c.statistic / 2.0) + 50
    GROUP BY ALL
),
tests AS (
    SELECT c.*, CASE WHEN c.dof = 0 OR c.statistic <= 0 THEN 1.0 ELSE greatest(0.0, 1 - s.lower_p) END AS p_value
    FROM chi c LEFT JOIN series s USING (stage, variable)
)
SELECT stage, variable, n_categories, statistic, dof, p_value FROM tests
