SELECT file_name, cells[1] AS user_id, cells[2] AS name, cells[3] AS email, cells[4] AS signup_date
FROM (${feed_records})
WHERE feed = 'user_lines'
