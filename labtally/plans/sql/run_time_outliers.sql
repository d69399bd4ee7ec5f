WITH quartiles AS (
  SELECT user_id, quantile_cont(experiment_run_time, 0.25) AS q1,
         quantile_cont(experiment_run_time, 0.75) AS q3
  FROM user_experiments
  GROUP BY ALL
  HAVING count(experiment_run_time) >= 8
)
SELECT experiment_id, user_id, experiment_run_time, q1, q3
FROM user_experiments JOIN quartiles USING (user_id)
WHERE experiment_run_time NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
