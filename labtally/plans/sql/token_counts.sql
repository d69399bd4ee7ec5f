-- Building block. Reads a relation named experiments.
SELECT user_id, compound_id, count(*) AS use_count
FROM (SELECT user_id, unnest(split(experiment_compound_ids, ';')) AS compound_id FROM experiments)
WHERE user_id IS NOT NULL
GROUP BY ALL
