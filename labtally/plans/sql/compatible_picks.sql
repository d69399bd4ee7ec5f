-- Building block. Reads a relation named experiments.
SELECT user_id, compound_id
FROM (${token_counts})
WINDOW own AS (PARTITION BY user_id)
QUALIFY max(use_count) OVER own = 1 OR compound_id = min(compound_id) OVER own
