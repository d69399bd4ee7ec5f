WITH scored AS (
  SELECT *, max(use_count) OVER (PARTITION BY user_id) AS top FROM (${compound_counts})
),
per_user AS (
  SELECT user_id, top, min(compound_id) AS coded_pick,
         arg_min(use_count, compound_id) AS coded_count,
         list(compound_id ORDER BY compound_id) FILTER (use_count = top) AS best
  FROM scored
  WHERE top > 1
  GROUP BY ALL
)
SELECT user_id, coded_pick, coded_count, array_to_string(best, ';') AS top_compounds,
       top AS top_count,
       CASE WHEN best = [coded_pick] THEN 'same'
            WHEN list_contains(best, coded_pick) THEN 'partial'
            ELSE 'different' END AS verdict
FROM per_user
