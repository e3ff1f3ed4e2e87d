SELECT max(created_on) AS last_created_on,
       count(*) FILTER (WHERE created_on > TIMESTAMP '2023-05-09 18:03:39.567')::BIGINT AS n_after
FROM cohort
