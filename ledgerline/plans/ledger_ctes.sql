-- Reference definition of the completion ledger, for checking the Spark build.
-- DuckDB SQL over the input tables registered as views under their own names.
-- These are common table expressions without the leading WITH; the last one,
-- `ledger`, holds the ledger rows. Instants are naive UTC timestamps.
tracked AS (
    SELECT DISTINCT study_id FROM study_registry WHERE study_id IS NOT NULL
),
cohort AS (
    SELECT participant_id,
           study_ids[1] AS study_id,
           external_id,
           timezone('UTC', try_cast(created_on AS TIMESTAMPTZ)) AS created_on
    FROM participants
    WHERE study_ids[1] IN (SELECT study_id FROM tracked)
),
new_opt_outs AS (
    SELECT participant_id, created_on FROM cohort
    WHERE created_on > TIMESTAMP '2023-05-09 18:03:39.567'
      AND participant_id IN (SELECT participant_id FROM participant_details WHERE sharing_scope = 'no_sharing')
),
opt_outs AS (
    SELECT participant_id, CASE WHEN max(known) = 1 THEN 'known' ELSE 'new' END AS source
    FROM (SELECT participant_id, 1 AS known FROM known_opt_outs
          UNION ALL SELECT participant_id, 0 AS known FROM new_opt_outs)
    GROUP BY participant_id
),
eligible AS (
    SELECT * FROM cohort WHERE participant_id NOT IN (SELECT participant_id FROM opt_outs)
),
adherence_distinct AS (
    SELECT DISTINCT a.*, e.external_id AS p_external_id
    FROM adherence_records a JOIN eligible e ON a.user_id = e.participant_id AND a.study_id = e.study_id
),
consented_adherence AS (
    SELECT user_id, study_id, instance_guid, session_guid, assessment_guid,
           timezone('UTC', try_cast(started_on AS TIMESTAMPTZ)) AS started_on,
           timezone('UTC', try_cast(finished_on AS TIMESTAMPTZ)) AS finished_on,
           declined,
           timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) AS event_timestamp,
           client_time_zone,
           p_external_id AS external_id,
           CASE WHEN finished_on IS NOT NULL AND NOT coalesce(declined, false) THEN 1 ELSE 0 END AS was_completed
    FROM adherence_distinct
),
ranked_uploads AS (
    SELECT u.*, timezone('UTC', try_cast(uploaded_on AS TIMESTAMPTZ)) AS uploaded_ts,
           row_number() OVER (PARTITION BY record_id
                              ORDER BY timezone('UTC', try_cast(uploaded_on AS TIMESTAMPTZ)) DESC NULLS FIRST,
                                       file_id DESC) AS upload_rank
    FROM (SELECT DISTINCT * FROM archive_uploads) u
),
versions AS (
    SELECT health_code, participant_version,
           first(study_memberships ORDER BY study_memberships NULLS FIRST, languages NULLS FIRST) AS study_memberships,
           first(languages ORDER BY study_memberships NULLS FIRST, languages NULLS FIRST) AS languages
    FROM participant_versions GROUP BY health_code, participant_version
),
archive_joined AS (
    SELECT k.*, v.study_memberships, v.languages,
           CASE WHEN strpos(trim(v.study_memberships, '|'), '|') > 0
                THEN substr(trim(v.study_memberships, '|'), 1, strpos(trim(v.study_memberships, '|'), '|') - 1)
                ELSE trim(v.study_memberships, '|') END AS m_pair
    FROM ranked_uploads k
    JOIN versions v ON k.health_code = v.health_code AND k.participant_version = v.participant_version
    WHERE k.upload_rank = 1
),
archive_parsed AS (
    SELECT *,
           nullif(CASE WHEN strpos(m_pair, '=') > 0 THEN substr(m_pair, 1, strpos(m_pair, '=') - 1) ELSE m_pair END, '') AS m_study,
           CASE WHEN strpos(m_pair, '=') > 0 THEN nullif(split_part(substr(m_pair, strpos(m_pair, '=') + 1), '=', 1), '') END AS m_external
    FROM archive_joined
),
archive_records AS (
    SELECT record_id, file_id, health_code, participant_version, instance_guid,
           m_study AS study_id, m_external AS external_id, study_memberships, languages,
           uploaded_ts AS uploaded_on,
           epoch_ms(exported_on) AS exported_on, epoch_ms(created_on) AS created_on,
           epoch_ms(modified_on) AS modified_on, epoch_ms(event_timestamp) AS event_timestamp_export,
           assessment_id, assessment_guid, assessment_revision, client_info, client_time_zone,
           schedule_guid, session_instance_guid, session_instance_start_day, session_start_event_id,
           1 AS in_archive
    FROM archive_parsed WHERE m_study IN (SELECT study_id FROM tracked)
),
project_assets AS (
    SELECT r.study_id, r.project_id, r.name,
           (SELECT a.asset_id FROM study_assets a WHERE a.parent_id = r.project_id AND a.name = 'Raw Data View' AND a.type = 'entityview' ORDER BY a.position, a.asset_id LIMIT 1) AS view_id,
           (SELECT a.asset_id FROM study_assets a WHERE a.parent_id = r.project_id AND a.name = 'Participant Versions' AND a.type = 'table' ORDER BY a.position, a.asset_id LIMIT 1) AS versions_id,
           (SELECT a.asset_id FROM study_assets a WHERE a.parent_id = r.project_id AND a.name = 'parquet' AND a.type = 'folder' ORDER BY a.position, a.asset_id LIMIT 1) AS parquet_folder_id,
           (SELECT a.asset_id FROM study_assets a WHERE a.parent_id = r.project_id AND a.name = 'scores' AND a.type = 'folder' ORDER BY a.position, a.asset_id LIMIT 1) AS score_folder_id
    FROM study_registry r
),
resolved_assets AS (
    SELECT p.*,
           (SELECT a.asset_id FROM study_assets a WHERE a.parent_id = p.score_folder_id AND a.type = 'file'
                AND contains(a.name, p.study_id) ORDER BY a.position, a.asset_id LIMIT 1) AS score_file_id
    FROM project_assets p
),
parquet_rows AS (
    SELECT r.study_id, q.folder_id, q.dataset, q.recordid
    FROM parquet_records q JOIN resolved_assets r ON q.folder_id = r.parquet_folder_id
),
parquet_layout AS (
    SELECT folder_id,
           CASE WHEN bool_or(dataset = 'dataset_archivemetadata_v1') THEN 'dataset_archivemetadata_v1' ELSE 'dataset_metadata' END AS chosen
    FROM parquet_rows GROUP BY folder_id
),
scan_parquet_fallback AS (
    SELECT DISTINCT p.study_id, p.recordid AS record_id, p.dataset
    FROM parquet_rows p JOIN parquet_layout l ON p.folder_id = l.folder_id AND p.dataset = l.chosen
    WHERE p.recordid IS NOT NULL
),
scan_score_files AS (
    SELECT r.study_id, s.recordid AS record_id, count(*)::BIGINT AS n_rows
    FROM score_records s JOIN resolved_assets r ON s.file_id = r.score_file_id
    WHERE s.recordid IS NOT NULL
    GROUP BY ALL
),
presence_sets AS (
    SELECT DISTINCT 'in_study' AS stage, v.record_id FROM study_view_records v
        WHERE v.record_id IS NOT NULL AND v.view_id IN (SELECT view_id FROM resolved_assets WHERE view_id IS NOT NULL)
    UNION
    SELECT DISTINCT 'in_parquet', record_id FROM scan_parquet_fallback
    UNION
    SELECT DISTINCT 'in_scores', record_id FROM scan_score_files
),
stage_flags AS (
    SELECT record_id,
           max(CASE WHEN stage = 'in_study' THEN 1 ELSE 0 END) AS in_study,
           max(CASE WHEN stage = 'in_parquet' THEN 1 ELSE 0 END) AS in_parquet,
           max(CASE WHEN stage = 'in_scores' THEN 1 ELSE 0 END) AS in_scores
    FROM presence_sets GROUP BY record_id
),
reconciled AS (
    SELECT e.record_id, a.was_completed, e.in_archive, e.assessment_id, a.started_on,
           coalesce(a.external_id, e.external_id) AS external_id, e.health_code,
           coalesce(a.study_id, e.study_id) AS study_id, e.study_memberships,
           coalesce(a.instance_guid, e.instance_guid) AS instance_guid,
           a.user_id, a.session_guid, coalesce(e.assessment_guid, a.assessment_guid) AS assessment_guid,
           a.finished_on, a.declined, a.event_timestamp,
           coalesce(e.client_time_zone, a.client_time_zone) AS client_time_zone,
           e.file_id, e.participant_version, e.uploaded_on, e.exported_on, e.created_on, e.modified_on,
           e.event_timestamp_export, e.assessment_revision, e.schedule_guid, e.session_instance_guid,
           e.session_instance_start_day, e.session_start_event_id, e.languages, e.client_info
    FROM consented_adherence a
    FULL OUTER JOIN archive_records e
      ON a.instance_guid = e.instance_guid AND a.external_id IS NOT DISTINCT FROM e.external_id
),
flagged AS (
    SELECT coalesce(r.record_id, f.record_id) AS record_id, r.* EXCLUDE (record_id),
           f.in_study, f.in_parquet, f.in_scores
    FROM (SELECT * FROM reconciled WHERE record_id IS NOT NULL) r
    FULL OUTER JOIN stage_flags f ON r.record_id = f.record_id
    UNION ALL BY NAME
    SELECT * FROM reconciled WHERE record_id IS NULL
),
client AS (
    SELECT *,
           CASE WHEN json_valid(client_info) AND json_type(client_info) = 'OBJECT' THEN 'json'
                WHEN regexp_matches(client_info, '(?s)^ClientInfo \[(.*)\]$') THEN 'legacy' END AS ci_kind,
           string_split(regexp_extract(client_info, '(?s)^ClientInfo \[(.*)\]$', 1), ', ') AS ci_parts
    FROM flagged
),
ledger AS (
    SELECT record_id, was_completed,
           coalesce(in_archive, 0) AS in_archive, coalesce(in_study, 0) AS in_study,
           coalesce(in_parquet, 0) AS in_parquet, coalesce(in_scores, 0) AS in_scores,
           assessment_id, started_on, external_id, health_code, study_id, study_memberships, instance_guid,
           user_id, session_guid, assessment_guid, finished_on, declined, event_timestamp, client_time_zone,
           file_id, participant_version, uploaded_on, exported_on, created_on, modified_on,
           event_timestamp_export, assessment_revision, schedule_guid, session_instance_guid,
           session_instance_start_day, session_start_event_id, languages,
           nullif(CASE ci_kind WHEN 'json' THEN json_extract_string(client_info, '$.appVersion')
                  WHEN 'legacy' THEN substr(list_filter(ci_parts, lambda x: starts_with(x, 'appVersion='))[-1], 12) END, 'null') AS app_version,
           nullif(CASE ci_kind WHEN 'json' THEN json_extract_string(client_info, '$.osName')
                  WHEN 'legacy' THEN substr(list_filter(ci_parts, lambda x: starts_with(x, 'osName='))[-1], 8) END, 'null') AS os_name,
           nullif(CASE ci_kind WHEN 'json' THEN json_extract_string(client_info, '$.osVersion')
                  WHEN 'legacy' THEN substr(list_filter(ci_parts, lambda x: starts_with(x, 'osVersion='))[-1], 11) END, 'null') AS os_version,
           nullif(CASE ci_kind WHEN 'json' THEN json_extract_string(client_info, '$.deviceName')
                  WHEN 'legacy' THEN substr(list_filter(ci_parts, lambda x: starts_with(x, 'deviceName='))[-1], 12) END, 'null') AS device_name
    FROM client
),
L AS (
    SELECT * FROM ledger WHERE assessment_id IS NULL OR assessment_id <> 'fnamea'
)
