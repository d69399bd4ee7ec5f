WITH lines AS (
  SELECT *, row_number() OVER (
    PARTITION BY feed, is_data, line ORDER BY delivered_at, file_name, line_no
  ) AS copy_no
  FROM (${delivered_lines})
)
SELECT feed, file_name, header_ok, count(*) AS total_lines, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (is_data AND len(fields) < len(expected)) AS short_lines,
       count(*) FILTER (is_data AND len(fields) = len(expected)) AS complete_lines,
       count(*) FILTER (is_data AND len(fields) > len(expected)) AS long_lines,
       count(*) FILTER (is_data AND copy_no > 1) AS repeated_lines
FROM lines
GROUP BY ALL
