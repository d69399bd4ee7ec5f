-- Building block: all pairs of users who have five or more compounds and share one.
WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS size
  FROM (SELECT DISTINCT user_id, compound_id FROM (${compound_uses}))
  QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM members a JOIN members b ON a.compound_id = b.compound_id AND a.user_id < b.user_id
GROUP BY user_a, user_b, a.size, b.size
