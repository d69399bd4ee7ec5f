WITH counts AS (
  SELECT date_trunc('month', started_at)::DATE AS month, compound_id, count(*) AS experiment_count
  FROM (${compound_uses})
  WHERE started_at IS NOT NULL
  GROUP BY ALL
),
chart AS (
  SELECT month,
         row_number() OVER (PARTITION BY month ORDER BY experiment_count DESC, compound_id) AS rank,
         compound_id, experiment_count
  FROM counts
)
SELECT chart.*, coalesce(earlier.experiment_count, 0) AS previous_count,
       earlier.rank AS previous_rank
FROM chart LEFT JOIN chart earlier
  ON earlier.compound_id = chart.compound_id AND earlier.month + INTERVAL 1 MONTH = chart.month
WHERE chart.rank <= 20
