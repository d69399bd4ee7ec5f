-- Building block: the accepted lines of all feeds, with cleaned cells and the fourth as a number.
SELECT feed, file_name, line_no, line, delivered_at,
       list_transform(fields, lambda field: CASE
         WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN replace(field, ',', '')
       END) AS cells,
       CASE WHEN regexp_full_match(cells[4], ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(cells[4] AS BIGINT) END AS run_time
FROM (${delivered_lines})
WHERE header_ok AND is_data AND len(fields) <= len(expected)
