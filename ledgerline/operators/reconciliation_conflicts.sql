-- Issues of each instance, by pairing its activity rows with its archive rows.
WITH a AS (SELECT * FROM consented_adherence WHERE instance_guid IS NOT NULL),
e AS (SELECT * FROM archive_records WHERE instance_guid IS NOT NULL),
issues AS (
    SELECT a.instance_guid, 'external_id_differs' AS issue FROM a JOIN e USING (instance_guid)
        WHERE a.external_id IS DISTINCT FROM e.external_id
    UNION
    SELECT a.instance_guid, 'study_differs' FROM a JOIN e USING (instance_guid)
        WHERE a.external_id IS NOT DISTINCT FROM e.external_id AND a.study_id <> e.study_id
    UNION SELECT instance_guid, 'repeated_activity' FROM a GROUP BY 1 HAVING count(*) > 1
    UNION SELECT instance_guid, 'repeated_record' FROM e GROUP BY 1 HAVING count(*) > 1
)
SELECT instance_guid, issue,
       (SELECT count(*) FROM a WHERE a.instance_guid = i.instance_guid) AS n_activities,
       (SELECT count(*) FROM e WHERE e.instance_guid = i.instance_guid) AS n_records,
       (SELECT count(*) FROM ledger l WHERE l.instance_guid = i.instance_guid) AS n_ledger_rows
FROM issues i
