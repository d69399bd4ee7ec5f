SELECT array_to_string(compound_set, ';') AS mixture, count(*) AS experiment_count,
       count(DISTINCT user_id) AS user_count, min(experiment_run_time) AS min_run_time,
       max(experiment_run_time) AS max_run_time, avg(experiment_run_time) AS avg_run_time
FROM (${experiment_sets})
WHERE user_id IS NOT NULL AND len(compound_set) > 1
GROUP BY ALL
HAVING user_count > 1
