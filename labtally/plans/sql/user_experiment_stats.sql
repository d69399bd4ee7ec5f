FROM lab_users FULL JOIN (
  SELECT user_id, count(*) AS experiment_count, avg(experiment_run_time) AS avg_experiment_run_time
  FROM user_experiments
  WHERE user_id IS NOT NULL
  GROUP BY ALL
) USING (user_id)
