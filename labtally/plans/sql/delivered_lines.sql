-- Building block: the lines of all feeds, each with its file's header and its fields.
WITH lines AS (
  SELECT 'user_lines' AS feed, ['user_id', 'name', 'email', 'signup_date'] AS expected, *
  FROM user_lines
  UNION ALL
  SELECT 'compound_lines', ['compound_id', 'compound_name', 'compound_structure'], *
  FROM compound_lines
  UNION ALL
  SELECT 'experiment_lines',
         ['experiment_id', 'user_id', 'experiment_compound_ids', 'experiment_run_time'], *
  FROM experiment_lines
),
marked AS (SELECT *, trim(line, ' ') = '' AS blank, split(line, chr(9)) AS fields FROM lines),
headers AS (
  SELECT feed, file_name, min(line_no) AS header_no, arg_min(line, line_no) AS header,
         split(replace(header, ',', ''), chr(9)) AS names
  FROM marked
  WHERE NOT blank
  GROUP BY feed, file_name
)
SELECT *, coalesce(names = expected, false) AS header_ok,
       NOT blank AND line_no > header_no AS is_data
FROM marked LEFT JOIN headers USING (feed, file_name)
