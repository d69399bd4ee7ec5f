-- Building block: one name per registered compound.
SELECT compound_id, min(compound_name) AS compound_name
FROM compounds
WHERE compound_id IS NOT NULL
GROUP BY ALL
