-- Building block: the last delivered record of each id in each feed.
FROM (${feed_records})
WHERE cells[1] IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY feed, cells[1] ORDER BY delivered_at DESC, file_name DESC, line_no DESC
)
