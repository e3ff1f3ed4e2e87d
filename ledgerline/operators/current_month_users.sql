WITH mau AS (
WITH m AS (SELECT last_day(started_on::DATE) AS month_end, count(DISTINCT health_code) AS n_users
           FROM L WHERE started_on IS NOT NULL GROUP BY 1),
cal AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH))::DATE) AS month_end FROM m)
SELECT c.month_end, coalesce(m.n_users, 0)::BIGINT AS n_users FROM cal c LEFT JOIN m ON c.month_end = m.month_end
)
SELECT month_end, n_users FROM mau WHERE month_end = (SELECT max(month_end) FROM mau)
