WITH latest AS (${latest_experiments}),
pieces AS (SELECT user_id, unnest(split(experiment_compound_ids, ';')) AS piece FROM latest),
texts AS (
  SELECT user_id AS value FROM lab_users UNION SELECT user_id FROM latest
  UNION SELECT compound_id FROM compounds UNION SELECT piece FROM pieces
),
ids AS (SELECT value, as_integer AS id FROM (${parsed_values}) WHERE as_integer IS NOT NULL),
registered AS (SELECT DISTINCT id AS user_id FROM lab_users JOIN ids ON value = user_id),
figures AS (
  SELECT id AS user_id, count(*) AS experiments,
         avg(experiment_run_time) FILTER (experiment_run_time > 0) AS avg_experiment_run_time
  FROM latest JOIN ids ON value = latest.user_id
  GROUP BY id
),
favourites AS (
  SELECT u.id AS user_id, c.id AS compound_id
  FROM pieces JOIN ids u ON u.value = pieces.user_id JOIN ids c ON c.value = piece
  GROUP BY u.id, c.id
  QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY count(*) DESC, c.id) = 1
),
names AS (
  SELECT id AS compound_id, min(compound_name) AS compound_name
  FROM compounds JOIN ids ON value = compounds.compound_id
  GROUP BY id
)
SELECT user_id, registered.user_id IS NOT NULL AS registered,
       coalesce(experiments, 0) AS experiment_count, avg_experiment_run_time,
       compound_id, compound_name
FROM registered FULL JOIN figures USING (user_id)
LEFT JOIN favourites USING (user_id) LEFT JOIN names USING (compound_id)
