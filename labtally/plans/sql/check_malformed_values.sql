SELECT source, value, count(*) AS occurrences
FROM (${input_values})
WHERE value IS NOT NULL AND if(kind = 'date', value <> '' AND as_date IS NULL, as_integer IS NULL)
GROUP BY ALL
