SELECT study_id, name || '(' || project_id || ')' AS label FROM study_registry
