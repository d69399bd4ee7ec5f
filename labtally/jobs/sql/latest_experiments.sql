SELECT *, count(*) OVER (PARTITION BY experiment_id) AS row_count
FROM user_experiments
WHERE experiment_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY experiment_id
  ORDER BY received_at DESC, experiment_run_time DESC NULLS LAST,
           experiment_compound_ids DESC NULLS LAST, user_id DESC NULLS LAST,
           started_at DESC NULLS LAST
)
