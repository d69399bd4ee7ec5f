WITH records AS (${last_records}),
new_users AS (
  SELECT cells[1] AS user_id, cells[2], cells[3], cells[4] FROM records WHERE feed = 'user_lines'
),
new_compounds AS (
  SELECT cells[1] AS compound_id, cells[2], cells[3] FROM records WHERE feed = 'compound_lines'
),
new_experiments AS (
  SELECT cells[1] AS experiment_id, cells[2], cells[3], run_time
  FROM records WHERE feed = 'experiment_lines'
),
users AS (FROM lab_users ANTI JOIN new_users USING (user_id) UNION ALL FROM new_users),
register AS (
  FROM compounds ANTI JOIN new_compounds USING (compound_id) UNION ALL FROM new_compounds
),
experiments AS (
  SELECT * EXCLUDE (started_at, received_at)
  FROM user_experiments ANTI JOIN new_experiments USING (experiment_id)
  UNION ALL FROM new_experiments
)
FROM (${derived_features})
