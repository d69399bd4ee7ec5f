SELECT file_name, cells[1] AS compound_id, cells[2] AS compound_name, cells[3] AS compound_structure
FROM (${feed_records})
WHERE feed = 'compound_lines'
