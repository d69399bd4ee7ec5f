WITH earlier AS (${features_before_october}), later AS (${user_features})
SELECT 'stored' AS side, count(*) AS copies, *
FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
UNION ALL
SELECT 'new', count(*), *
FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
