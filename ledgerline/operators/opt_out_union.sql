SELECT participant_id, source FROM opt_outs
