WITH members AS (
  SELECT DISTINCT compound_id, string_agg(element || atoms, '' ORDER BY element) AS composition
  FROM (${formula_atoms})
  GROUP BY compound_id, formula
),
pieces AS (
  SELECT row_no, unnest(split(experiment_compound_ids, ';')) AS compound_id
  FROM (${experiment_sets})
)
SELECT composition, count(DISTINCT compound_id) AS compound_count,
       string_agg(DISTINCT compound_id, ';' ORDER BY compound_id) AS compound_ids,
       count(DISTINCT row_no) AS experiment_count
FROM members LEFT JOIN pieces USING (compound_id)
GROUP BY ALL
HAVING compound_count > 1
