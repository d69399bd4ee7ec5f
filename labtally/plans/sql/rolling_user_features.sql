WITH days AS (SELECT DISTINCT user_id, started_at::DATE AS day FROM user_experiments),
figures AS (
  SELECT user_id, day, count(*) AS experiment_count,
         avg(experiment_run_time) AS avg_experiment_run_time
  FROM days JOIN user_experiments USING (user_id)
  WHERE started_at::DATE BETWEEN day - 29 AND day
  GROUP BY ALL
),
variety AS (
  SELECT user_id, day, count(DISTINCT compound_id) AS compounds
  FROM days JOIN (${compound_uses}) USING (user_id)
  WHERE started_at::DATE BETWEEN day - 29 AND day
  GROUP BY ALL
)
SELECT figures.*, coalesce(compounds, 0) AS compound_count
FROM figures LEFT JOIN variety USING (user_id, day)
