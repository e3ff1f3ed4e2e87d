SELECT r.study_id, r.name, max(l.finished_on) AS last_finished_on
FROM L l JOIN study_registry r ON l.study_id = r.study_id
WHERE l.in_scores = 1
GROUP BY r.study_id, r.name
