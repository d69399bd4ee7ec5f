-- The values parsed from each exported record. How the record itself is spelled is not fixed.
SELECT * REPLACE (
  epoch_ms(signup_date) AS signup_date,
  round(avg_experiment_run_time, 10) AS avg_experiment_run_time
)
FROM (${user_features})
