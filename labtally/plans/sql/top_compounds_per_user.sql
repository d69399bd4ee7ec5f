WITH counts AS (
  SELECT user_id, compound_id, count(*) AS experiment_count FROM (${compound_uses}) GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY experiment_count DESC, compound_id)::INTEGER
         AS rank,
       compound_id, compound_name, experiment_count, experiment_count / user_rows AS share
FROM counts
JOIN (SELECT user_id, count(*) AS user_rows FROM user_experiments GROUP BY ALL) USING (user_id)
LEFT JOIN (${compound_names}) USING (compound_id)
QUALIFY rank <= 3
