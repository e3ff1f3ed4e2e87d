SELECT file_id, record_id,
       CASE WHEN upload_rank > 1 THEN 'superseded'
            WHEN v_health IS NULL THEN 'no_version'
            WHEN m_study IS NULL OR m_study NOT IN (SELECT study_id FROM tracked) THEN 'untracked_study' END AS reason
FROM (
    SELECT r.file_id, r.record_id, r.upload_rank, v.health_code AS v_health,
           nullif(CASE WHEN strpos(p.pair, '=') > 0 THEN substr(p.pair, 1, strpos(p.pair, '=') - 1) ELSE p.pair END, '') AS m_study
    FROM ranked_uploads r
    LEFT JOIN versions v ON r.health_code = v.health_code AND r.participant_version = v.participant_version
    CROSS JOIN LATERAL (SELECT CASE WHEN strpos(trim(v.study_memberships, '|'), '|') > 0
                                    THEN substr(trim(v.study_memberships, '|'), 1, strpos(trim(v.study_memberships, '|'), '|') - 1)
                                    ELSE trim(v.study_memberships, '|') END AS pair) p
) x
WHERE CASE WHEN upload_rank > 1 THEN 'superseded'
           WHEN v_health IS NULL THEN 'no_version'
           WHEN m_study IS NULL OR m_study NOT IN (SELECT study_id FROM tracked) THEN 'untracked_study' END IS NOT NULL
