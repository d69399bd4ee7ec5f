WITH uses AS (${compound_uses}), names AS (${compound_names}),
figures AS (
  SELECT compound_id, count(*) AS experiments, count(DISTINCT user_id) AS users,
         avg(experiment_run_time) AS avg_experiment_run_time
  FROM uses
  GROUP BY ALL
),
top_users AS (
  SELECT compound_id, user_id AS top_user_id
  FROM uses
  WHERE user_id IS NOT NULL
  GROUP BY compound_id, user_id
  QUALIFY row_number() OVER (PARTITION BY compound_id ORDER BY count(*) DESC, user_id) = 1
)
SELECT compound_id, names.compound_id IS NOT NULL AS registered, compound_name,
       coalesce(experiments, 0) AS experiment_count, coalesce(users, 0) AS user_count,
       avg_experiment_run_time, top_user_id
FROM names FULL JOIN figures USING (compound_id) LEFT JOIN top_users USING (compound_id)
