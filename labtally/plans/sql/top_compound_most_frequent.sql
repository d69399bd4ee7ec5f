SELECT user_id, compound_id
FROM (${compound_counts})
QUALIFY use_count = max(use_count) OVER (PARTITION BY user_id)
