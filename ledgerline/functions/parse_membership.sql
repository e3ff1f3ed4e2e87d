SELECT study_memberships,
       nullif(CASE WHEN strpos(pair, '=') > 0 THEN substr(pair, 1, strpos(pair, '=') - 1) ELSE pair END, '') AS study_id,
       CASE WHEN strpos(pair, '=') > 0 THEN nullif(split_part(substr(pair, strpos(pair, '=') + 1), '=', 1), '') END AS external_id,
       nullif(CASE WHEN strpos(whole, '=') > 0 THEN substr(whole, 1, strpos(whole, '=') - 1) ELSE whole END, '') AS study_id_ref,
       CASE WHEN strpos(whole, '=') > 0 THEN nullif(split_part(substr(whole, strpos(whole, '=') + 1), '=', 1), '') END AS external_id_ref
FROM (
    SELECT study_memberships, trim(study_memberships, '|') AS whole,
           CASE WHEN strpos(trim(study_memberships, '|'), '|') > 0
                THEN substr(trim(study_memberships, '|'), 1, strpos(trim(study_memberships, '|'), '|') - 1)
                ELSE trim(study_memberships, '|') END AS pair
    FROM (SELECT DISTINCT study_memberships FROM participant_versions WHERE study_memberships IS NOT NULL)
)
