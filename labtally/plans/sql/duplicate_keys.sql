SELECT 'lab_users' AS table_name, user_id AS key_value, count(*) AS row_count,
       count(DISTINCT (name, email, signup_date)) AS version_count
FROM lab_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'compounds', compound_id, count(*), count(DISTINCT (compound_name, compound_structure))
FROM compounds WHERE compound_id IS NOT NULL GROUP BY compound_id HAVING count(*) > 1
UNION ALL
SELECT 'user_experiments', experiment_id, count(*),
       count(DISTINCT (user_id, experiment_compound_ids, experiment_run_time))
FROM user_experiments WHERE experiment_id IS NOT NULL GROUP BY experiment_id HAVING count(*) > 1
