SELECT participant_id, study_id, external_id, created_on FROM eligible
