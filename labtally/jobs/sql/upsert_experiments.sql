WITH stored AS (
  SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time
  FROM (${latest_experiments})
),
delivered (experiment_id, user_id, experiment_compound_ids, experiment_run_time) AS (
  SELECT cells[1], cells[2], cells[3], run_time
  FROM (${last_records}) WHERE feed = 'experiment_lines'
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN delivered USING (experiment_id)
UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING (experiment_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM stored)
UNION ALL SELECT *, 'updated'
          FROM (FROM delivered EXCEPT FROM stored) SEMI JOIN stored USING (experiment_id)
