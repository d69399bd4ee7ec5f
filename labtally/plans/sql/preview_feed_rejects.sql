WITH lines AS (${delivered_lines})
SELECT DISTINCT feed, file_name, header_no AS line_no, header AS line,
       if(header IS NULL, 'missing_header', 'wrong_header') AS reason
FROM lines WHERE NOT header_ok
UNION ALL
SELECT feed, file_name, line_no, line, 'extra_fields'
FROM lines WHERE header_ok AND is_data AND len(fields) > len(expected)
UNION ALL
SELECT feed, file_name, line_no, line, 'not_an_integer'
FROM (${feed_records}) WHERE feed = 'experiment_lines' AND cells[4] IS NOT NULL AND run_time IS NULL
