WITH marked AS (
  SELECT *, started_at > lag(started_at) OVER in_order + INTERVAL 30 MINUTE AS after_pause
  FROM user_experiments
  WHERE user_id IS NOT NULL AND started_at IS NOT NULL
  WINDOW in_order AS (PARTITION BY user_id ORDER BY started_at)
),
numbered AS (
  SELECT *,
         count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY started_at) AS session_no
  FROM marked
)
SELECT user_id, min(started_at) AS session_start, max(started_at) AS session_end,
       count(*) AS experiment_count,
       TRY_CAST(coalesce(sum(experiment_run_time), 0) AS BIGINT) AS total_run_time
FROM numbered
GROUP BY user_id, session_no
