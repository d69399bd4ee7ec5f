SELECT started_at::DATE AS day, compound_id, compound_name, count(*) AS experiment_count,
       avg(experiment_run_time) AS avg_experiment_run_time
FROM (${compound_uses}) LEFT JOIN (${compound_names}) USING (compound_id)
WHERE started_at IS NOT NULL
GROUP BY ALL
