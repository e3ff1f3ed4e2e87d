WITH records AS (
    SELECT user_id, record_id, min(started_on) AS started_on, min(assessment_id) AS assessment_id, min(study_id) AS study_id
    FROM L WHERE was_completed = 1 AND record_id IS NOT NULL GROUP BY user_id, record_id
),
numbered AS (
    SELECT *, CASE WHEN assessment_id IS NOT NULL THEN
        row_number() OVER (PARTITION BY user_id, assessment_id ORDER BY started_on NULLS LAST, record_id) END AS attempt
    FROM records
),
scores AS (
    SELECT DISTINCT recordid, score_name, score_value FROM score_records
    WHERE file_id IN (SELECT score_file_id FROM resolved_assets WHERE score_file_id IS NOT NULL)
)
SELECT n.study_id, n.user_id, n.record_id, n.assessment_id, n.started_on, n.attempt, s.score_name, s.score_value
FROM numbered n JOIN scores s ON n.record_id = s.recordid
