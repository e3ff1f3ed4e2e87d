WITH w AS (SELECT (date_trunc('week', started_on)::DATE + 6) AS week_end, count(*) AS n FROM L
           WHERE was_completed = 1 AND started_on IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM w)
SELECT c.week_end, coalesce(w.n, 0)::BIGINT AS n FROM cal c LEFT JOIN w ON c.week_end = w.week_end
