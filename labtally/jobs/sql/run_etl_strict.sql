WITH users AS (${ingest_user_files}), register AS (${ingest_compound_files}),
experiments AS (${ingest_experiment_files}), picks AS (${compatible_picks}),
rejects AS (${preview_feed_rejects}),
joined AS (
  SELECT *, user_id AS user_text, compound_id AS compound_text, signup_date AS date_text
  FROM (${joined_features})
),
counts AS (
  SELECT count(*) AS row_count,
         (SELECT count(*) FROM rejects WHERE reason LIKE '%header') AS rejected_files,
         (SELECT count(*) FROM rejects WHERE reason = 'extra_fields') AS rejected_lines,
         (SELECT count(*) FROM rejects WHERE reason = 'not_an_integer') AS bad_run_times,
         count(*) FILTER (user_text IS NULL OR compound_text IS NULL) AS orphan_rows,
         count(*) FILTER (
           (user_text IS NOT NULL AND user_id IS NULL)
           OR (compound_text IS NOT NULL AND compound_id IS NULL)
           OR (date_text <> '' AND signup_date IS NULL)
         ) AS malformed_rows
  FROM (${converted_features})
),
judged AS (
  SELECT *, concat_ws(', ',
    'rejected_files=' || nullif(rejected_files, 0), 'rejected_lines=' || nullif(rejected_lines, 0),
    'bad_run_times=' || nullif(bad_run_times, 0), 'orphan_rows=' || nullif(orphan_rows, 0),
    'malformed_rows=' || nullif(malformed_rows, 0)
  ) AS defects
  FROM counts
)
SELECT if(defects = '', 'success', 'error') AS status, if(defects = '', 200, 500) AS status_code,
       * EXCLUDE (defects),
       if(defects = '', 'ETL process completed for ' || row_count || ' rows',
          'Nothing was loaded: ' || defects) AS message
FROM judged
