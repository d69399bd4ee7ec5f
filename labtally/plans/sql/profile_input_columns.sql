WITH columns (table_name, column_name, cells) AS (
  SELECT 'lab_users', 'user_id', list(user_id) FROM lab_users
  UNION ALL SELECT 'lab_users', 'name', list(name) FROM lab_users
  UNION ALL SELECT 'lab_users', 'email', list(email) FROM lab_users
  UNION ALL SELECT 'lab_users', 'signup_date', list(signup_date) FROM lab_users
  UNION ALL SELECT 'compounds', 'compound_id', list(compound_id) FROM compounds
  UNION ALL SELECT 'compounds', 'compound_name', list(compound_name) FROM compounds
  UNION ALL SELECT 'compounds', 'compound_structure', list(compound_structure) FROM compounds
  UNION ALL SELECT 'user_experiments', 'experiment_id', list(experiment_id) FROM user_experiments
  UNION ALL SELECT 'user_experiments', 'user_id', list(user_id) FROM user_experiments
  UNION ALL SELECT 'user_experiments', 'experiment_compound_ids', list(experiment_compound_ids)
            FROM user_experiments
  UNION ALL SELECT 'user_experiments', 'experiment_run_time', list(experiment_run_time::VARCHAR)
            FROM user_experiments
),
counts AS (
  SELECT *, count(*) AS n
  FROM (SELECT table_name, column_name, unnest(cells) AS value FROM columns)
  GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       count(value) AS distinct_count,
       max(length(value)) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM columns LEFT JOIN counts USING (table_name, column_name)
GROUP BY ALL
