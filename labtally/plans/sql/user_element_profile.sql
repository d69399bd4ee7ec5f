WITH elements AS (
  FROM (${formula_atoms}) QUALIFY formula = min(formula) OVER (PARTITION BY compound_id)
)
SELECT user_id, element, count(DISTINCT compound_id) AS compound_count,
       count(DISTINCT row_no) AS experiment_count, sum(atoms)::BIGINT AS atom_count
FROM (${compound_uses}) JOIN elements USING (compound_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
