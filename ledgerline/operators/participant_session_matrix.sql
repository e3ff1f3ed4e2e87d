WITH r AS (SELECT * FROM L WHERE external_id IS NOT NULL AND session_guid IS NOT NULL),
s AS (SELECT study_id, external_id, session_guid, sum(in_study) AS n FROM r GROUP BY ALL),
p AS (SELECT DISTINCT study_id, external_id FROM r),
q AS (SELECT DISTINCT study_id, session_guid FROM r)
SELECT p.study_id, p.external_id, q.session_guid, coalesce(s.n, 0)::BIGINT AS n
FROM p JOIN q ON p.study_id IS NOT DISTINCT FROM q.study_id
LEFT JOIN s ON s.study_id IS NOT DISTINCT FROM p.study_id AND s.external_id = p.external_id AND s.session_guid = q.session_guid
