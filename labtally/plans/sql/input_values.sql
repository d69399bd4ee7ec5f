-- Building block: every id and signup date in the inputs, as text and parsed.
WITH texts AS (
  SELECT 'user' AS kind, 'lab_users.user_id' AS source, user_id AS value FROM lab_users
  UNION ALL SELECT 'date', 'lab_users.signup_date', signup_date FROM lab_users
  UNION ALL SELECT 'compound', 'compounds.compound_id', compound_id FROM compounds
  UNION ALL SELECT 'user', 'user_experiments.user_id', user_id FROM user_experiments
  UNION ALL SELECT 'compound', 'user_experiments.experiment_compound_ids',
                   unnest(split(experiment_compound_ids, ';'))
            FROM user_experiments
)
${parsed_values}
