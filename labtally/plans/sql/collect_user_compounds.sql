SELECT user_id, string_agg(compound_id, ';' ORDER BY compound_id) AS compound_ids,
       count(*) AS compound_count, max(use_count) AS max_use_count
FROM (${compound_counts})
GROUP BY ALL
