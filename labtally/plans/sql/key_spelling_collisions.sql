SELECT kind, as_integer AS id, count(DISTINCT value) AS spelling_count,
       string_agg(DISTINCT value, '|' ORDER BY value) AS spellings, count(*) AS occurrences
FROM (${input_values})
WHERE kind <> 'date' AND as_integer IS NOT NULL
GROUP BY ALL
HAVING spelling_count > 1
