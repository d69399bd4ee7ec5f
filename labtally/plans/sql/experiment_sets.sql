-- Building block: each experiment row with a number and its sorted set of compounds.
SELECT *, row_number() OVER (ORDER BY user_experiments) AS row_no,
       list_sort(list_distinct(list_filter(
         split(coalesce(experiment_compound_ids, ''), ';'), lambda piece: piece <> ''
       ))) AS compound_set
FROM user_experiments
