-- Building block. Reads relations named users, register, experiments and picks.
WITH figures AS (
  SELECT user_id, count(*) AS experiment_count, avg(experiment_run_time) AS avg_experiment_run_time
  FROM experiments
  WHERE user_id IS NOT NULL
  GROUP BY ALL
)
SELECT user_id, name, email, signup_date, experiment_count, avg_experiment_run_time,
       compound_id, compound_name, compound_structure
FROM (FROM users FULL JOIN figures USING (user_id))
FULL JOIN (FROM picks FULL JOIN register USING (compound_id)) USING (user_id)
