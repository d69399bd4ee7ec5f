SELECT kind, id, count(*) AS experiment_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (
  SELECT 'user' AS kind, user_id AS id, received_at
  FROM user_experiments ANTI JOIN lab_users USING (user_id)
  UNION ALL
  SELECT 'compound', compound_id, received_at
  FROM (${compound_uses}) ANTI JOIN compounds USING (compound_id)
)
WHERE id IS NOT NULL
GROUP BY ALL
