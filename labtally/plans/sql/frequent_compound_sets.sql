WITH RECURSIVE uses AS (SELECT row_no, compound_id FROM (${compound_uses})),
occurrences AS (
  SELECT row_no, [compound_id] AS items FROM uses
  UNION ALL
  SELECT row_no, list_append(items, compound_id)
  FROM occurrences JOIN uses USING (row_no)
  WHERE len(items) < 4 AND compound_id > items[-1]
  QUALIFY count(*) OVER (PARTITION BY items, compound_id) >= 20
)
SELECT array_to_string(items, ';') AS compound_ids, len(items)::INTEGER AS set_size,
       count(*) AS support
FROM occurrences
WHERE len(items) > 1
GROUP BY items
