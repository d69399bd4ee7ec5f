WITH lines AS (${delivered_lines}),
columns AS (
  SELECT feed, file_name, generate_subscripts(names, 1)::INTEGER AS position,
         unnest(names) AS column_name
  FROM lines
  WHERE line_no = header_no
),
texts AS (
  SELECT feed, file_name, position, coalesce(fields[position], '') AS value
  FROM columns JOIN lines USING (feed, file_name)
  WHERE is_data AND len(fields) <= len(names)
),
evidence AS (
  SELECT feed, file_name, position, bool_and(as_integer IS NOT NULL) AS integers,
         bool_and(
           value IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
           OR regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         ) AS numbers
  FROM (${parsed_values})
  GROUP BY ALL
)
SELECT columns.*,
       CASE WHEN integers THEN 'bigint' WHEN numbers THEN 'double' ELSE 'string' END
         AS inferred_type,
       CASE WHEN integers THEN 'INTEGER' WHEN numbers THEN 'NUMERIC' ELSE 'TEXT' END AS sql_type
FROM columns LEFT JOIN evidence USING (feed, file_name, position)
