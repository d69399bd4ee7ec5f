WITH nodes AS (SELECT DISTINCT compound_id AS node FROM (${compound_uses})),
links AS MATERIALIZED (
  SELECT compound_a AS one, compound_b AS other
  FROM (${compound_pair_lift})
  WHERE together * 10 >= count_a AND together * 10 >= count_b
)
SELECT node AS compound_id, component AS family_id, size AS family_size
FROM (${connected_components})
