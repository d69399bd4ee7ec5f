SELECT file_name, cells[1] AS experiment_id, cells[2] AS user_id,
       cells[3] AS experiment_compound_ids, run_time AS experiment_run_time
FROM (${feed_records})
WHERE feed = 'experiment_lines'
