WITH lists AS (SELECT *, split(experiment_compound_ids, ';') AS pieces FROM user_experiments)
SELECT experiment_id, user_id, generate_subscripts(pieces, 1)::INTEGER AS position,
       unnest(pieces) AS compound_id, experiment_run_time
FROM lists
UNION ALL
SELECT experiment_id, user_id, NULL, NULL, experiment_run_time FROM lists WHERE pieces IS NULL
