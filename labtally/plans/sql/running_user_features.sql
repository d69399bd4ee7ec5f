WITH dated AS (FROM (${experiment_sets}) WHERE user_id IS NOT NULL AND started_at IS NOT NULL),
uses AS (
  SELECT row_no, rank() OVER earliest = 1 AS is_new, row_number() OVER earliest = 1 AS is_first
  FROM (SELECT row_no, user_id, started_at, unnest(compound_set) AS compound_id FROM dated)
  WINDOW earliest AS (PARTITION BY user_id, compound_id ORDER BY started_at)
),
novelty AS (
  SELECT row_no, count(*) FILTER (is_new) AS news, count(*) FILTER (is_first) AS firsts
  FROM uses
  GROUP BY ALL
)
SELECT experiment_id, user_id, started_at, count(*) OVER past AS prior_count,
       avg(experiment_run_time) OVER past AS prior_avg_run_time,
       coalesce(sum(firsts) OVER past, 0)::BIGINT AS prior_compounds,
       coalesce(news, 0) AS new_compounds
FROM dated LEFT JOIN novelty USING (row_no)
WINDOW past AS (
  PARTITION BY user_id ORDER BY epoch_us(started_at)
  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
