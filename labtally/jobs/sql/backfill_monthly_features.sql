WITH months AS (
  SELECT DISTINCT user_id, date_trunc('month', started_at)::DATE AS month FROM user_experiments
),
figures AS (
  SELECT user_id, month, count(*) AS experiment_count,
         avg(experiment_run_time) AS avg_experiment_run_time
  FROM months JOIN user_experiments USING (user_id)
  WHERE started_at < month + INTERVAL 1 MONTH
  GROUP BY ALL
),
favourites AS (
  SELECT user_id, month, compound_id, count(*) AS uses
  FROM months JOIN (${compound_uses}) USING (user_id)
  WHERE started_at < month + INTERVAL 1 MONTH
  GROUP BY user_id, month, compound_id
  QUALIFY row_number() OVER (PARTITION BY user_id, month ORDER BY uses DESC, compound_id) = 1
)
SELECT figures.*, compound_id, coalesce(uses, 0) AS use_count
FROM figures LEFT JOIN favourites USING (user_id, month)
