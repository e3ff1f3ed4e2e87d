-- Ledger records of opted-out participants, traced by instance and by membership.
WITH gone AS (SELECT p.* FROM participants p WHERE p.participant_id IN (SELECT participant_id FROM opt_outs)),
pairs AS (
    SELECT health_code, unnest(string_split(trim(study_memberships, '|'), '|')) AS pair FROM participant_versions
),
members AS (
    SELECT health_code, nullif(string_split(pair, '=')[1], '') AS study_id, nullif(string_split(pair, '=')[2], '') AS external_id FROM pairs
),
codes AS (
    SELECT m.health_code FROM members m JOIN gone g ON list_contains(g.study_ids, m.study_id) AND g.external_id = m.external_id
),
theirs AS (
    SELECT record_id FROM archive_uploads
    WHERE instance_guid IN (SELECT instance_guid FROM adherence_records WHERE user_id IN (SELECT participant_id FROM opt_outs))
       OR health_code IN (SELECT health_code FROM codes WHERE health_code IS NOT NULL)
)
SELECT record_id, max(in_archive) AS in_archive, max(in_study) AS in_study, max(in_parquet) AS in_parquet,
       max(in_scores) AS in_scores, count(*) AS n_rows
FROM ledger WHERE record_id IN (SELECT record_id FROM theirs) GROUP BY record_id
