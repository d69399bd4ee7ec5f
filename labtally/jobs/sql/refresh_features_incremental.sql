WITH batches AS (
  SELECT user_id, max(CASE WHEN received_at < TIMESTAMP '2025-10-01' THEN 0
                           WHEN received_at < TIMESTAMP '2025-11-01' THEN 1
                           WHEN received_at < TIMESTAMP '2025-12-01' THEN 2
                           ELSE 3 END) AS last_batch
  FROM user_experiments
  GROUP BY ALL
),
joined AS (FROM (${join_features}) LEFT JOIN batches USING (user_id))
${converted_features}
