WITH numbered AS (${experiment_sets}),
unknowns AS (
  SELECT row_no, count(DISTINCT compound_id) AS pieces
  FROM (SELECT row_no, unnest(split(experiment_compound_ids, ';')) AS compound_id FROM numbered)
  ANTI JOIN compounds USING (compound_id)
  GROUP BY ALL
)
SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time,
       coalesce(pieces, 0) AS unknown_compounds,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN user_id NOT IN (SELECT user_id FROM lab_users WHERE user_id IS NOT NULL)
              THEN 'unknown_user'
            WHEN experiment_compound_ids IS NULL THEN 'missing_list'
            WHEN pieces > 0 THEN 'unknown_compound'
            ELSE 'accepted' END AS verdict
FROM numbered LEFT JOIN unknowns USING (row_no)
