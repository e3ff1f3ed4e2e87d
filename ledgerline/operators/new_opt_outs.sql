SELECT participant_id, created_on FROM new_opt_outs
