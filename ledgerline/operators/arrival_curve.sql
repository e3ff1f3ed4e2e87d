-- Running share of completed records that reached a stage within so many days of their finish.
WITH finished AS (SELECT * FROM L WHERE was_completed = 1 AND finished_on IS NOT NULL),
uploaded AS (SELECT record_id, epoch_ms(min(created_on)) AS arrived FROM archive_uploads GROUP BY 1),
viewed AS (
    SELECT record_id, min(created_on)::TIMESTAMPTZ AT TIME ZONE 'UTC' AS arrived FROM study_view_records
    WHERE view_id IN (SELECT view_id FROM resolved_assets WHERE view_id IS NOT NULL) GROUP BY 1
),
arrivals AS (
    SELECT 'in_archive' AS stage, epoch_us(arrived) - epoch_us(finished_on) AS us FROM finished JOIN uploaded USING (record_id) WHERE in_archive = 1
    UNION ALL
    SELECT 'in_study', epoch_us(arrived) - epoch_us(finished_on) FROM finished JOIN viewed USING (record_id) WHERE in_study = 1
),
days AS (SELECT stage, greatest(floor(us / 86400e6), 0)::BIGINT AS days, count(*) AS n FROM arrivals GROUP BY 1, 2),
running AS (SELECT stage, days, (sum(n) OVER (PARTITION BY stage ORDER BY days))::BIGINT AS n FROM days)
SELECT stage, days, n, 100.0 * n / (SELECT count(*) FROM finished) AS pct FROM running
