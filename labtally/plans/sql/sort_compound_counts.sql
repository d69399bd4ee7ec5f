SELECT *, row_number() OVER (ORDER BY use_count DESC, user_id, compound_id) AS position
FROM (${compound_counts})
