SELECT *, count(*) OVER (PARTITION BY user_id, use_count) AS tied_compounds
FROM (${compound_counts})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY use_count DESC, compound_id) = 1
