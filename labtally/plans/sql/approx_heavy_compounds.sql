SELECT compound_id, count(*) AS approx_count
FROM (${compound_uses})
GROUP BY compound_id
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
