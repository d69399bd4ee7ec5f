-- Building block: the atoms per element in each valid formula of each compound.
WITH valid AS (
  SELECT DISTINCT compound_id, compound_structure AS formula
  FROM compounds
  WHERE compound_id IS NOT NULL
    AND regexp_full_match(compound_structure, '([A-Z][a-z]?([1-9][0-9]{0,3})?)+')
)
SELECT compound_id, formula, regexp_extract(term, '[A-Za-z]+') AS element,
       sum(coalesce(TRY_CAST(regexp_extract(term, '[0-9]+') AS BIGINT), 1)) AS atoms
FROM (SELECT *, unnest(regexp_extract_all(formula, '[A-Z][a-z]?[0-9]*')) AS term FROM valid)
GROUP BY ALL
