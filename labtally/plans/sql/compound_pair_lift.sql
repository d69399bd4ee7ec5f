WITH uses AS (
  SELECT row_no, compound_id, count(*) OVER (PARTITION BY compound_id) AS own_rows
  FROM (${compound_uses})
)
SELECT a.compound_id AS compound_a, b.compound_id AS compound_b, count(*) AS together,
       a.own_rows AS count_a, b.own_rows AS count_b,
       together * (SELECT count(DISTINCT row_no) FROM uses) / (count_a * count_b) AS lift
FROM uses a JOIN uses b ON a.row_no = b.row_no AND a.compound_id < b.compound_id
GROUP BY compound_a, compound_b, count_a, count_b
HAVING together >= 3
