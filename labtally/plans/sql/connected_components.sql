-- Building block. Reads relations named nodes (node) and links (one, other).
WITH RECURSIVE reachable AS (
  SELECT node, node AS origin FROM nodes
  UNION
  SELECT other, origin
  FROM reachable
  JOIN (SELECT one, other FROM links UNION SELECT other, one FROM links) ON node = one
  WHERE other > origin
)
SELECT node, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size
FROM reachable
GROUP BY node
