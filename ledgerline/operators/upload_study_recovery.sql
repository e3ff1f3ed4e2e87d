-- For each kept upload without a participant version, the first evidence that names its study.
WITH lost AS (
    SELECT u.file_id, u.record_id, u.health_code, u.participant_version, u.instance_guid
    FROM ranked_uploads u
    WHERE upload_rank = 1
      AND NOT EXISTS (SELECT 1 FROM versions v WHERE v.health_code = u.health_code AND v.participant_version = u.participant_version)
),
pairs AS (
    SELECT health_code, participant_version, string_split(trim(study_memberships, '|'), '|')[1] AS pair FROM participant_versions
),
known AS (
    SELECT health_code, participant_version, nullif(string_split(pair, '=')[1], '') AS study_id
    FROM pairs WHERE nullif(string_split(pair, '=')[1], '') IS NOT NULL
),
chosen AS (
    SELECT l.file_id,
           coalesce(
               (SELECT max(k.participant_version) FROM known k WHERE k.health_code = l.health_code
                   AND (l.participant_version IS NULL OR k.participant_version < l.participant_version)),
               (SELECT min(k.participant_version) FROM known k WHERE k.health_code = l.health_code
                   AND k.participant_version > l.participant_version)) AS version
    FROM lost l
),
evidence AS (
    SELECT l.file_id, l.record_id,
           (SELECT min(k.study_id) FROM known k WHERE k.health_code = l.health_code AND k.participant_version = c.version) AS by_version,
           (SELECT min(a.study_id) FROM adherence_records a WHERE a.instance_guid = l.instance_guid) AS by_activity,
           (SELECT min(r.study_id) FROM study_view_records s JOIN resolved_assets r ON s.view_id = r.view_id
               WHERE s.record_id = l.record_id) AS by_view
    FROM lost l JOIN chosen c USING (file_id)
)
SELECT file_id, record_id, coalesce(by_version, by_activity, by_view) AS study_id,
       CASE WHEN by_version IS NOT NULL THEN 'version' WHEN by_activity IS NOT NULL THEN 'activity'
            WHEN by_view IS NOT NULL THEN 'view' END AS evidence
FROM evidence
