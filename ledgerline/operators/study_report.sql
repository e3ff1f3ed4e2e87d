SELECT r.study_id, r.name || '(' || r.project_id || ')' AS label,
       count(l.in_archive)::BIGINT AS n_records,
       count(DISTINCT l.external_id)::BIGINT AS n_participants,
       count(DISTINCT l.session_guid)::BIGINT AS n_sessions,
       coalesce(sum(l.was_completed), 0)::BIGINT AS n_completed,
       coalesce(sum(l.in_archive), 0)::BIGINT AS n_archive,
       coalesce(sum(l.in_study), 0)::BIGINT AS n_study,
       coalesce(sum(l.in_parquet), 0)::BIGINT AS n_parquet,
       coalesce(sum(l.in_scores), 0)::BIGINT AS n_scores,
       min(l.started_on) AS first_started_on, max(l.started_on) AS last_started_on
FROM (SELECT *, row_number() OVER () AS i FROM study_registry) r LEFT JOIN L l ON l.study_id = r.study_id
GROUP BY r.i, r.study_id, r.name, r.project_id
