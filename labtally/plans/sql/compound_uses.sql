-- Building block: one row per experiment row and compound that it uses.
SELECT * EXCLUDE (compound_set, experiment_compound_ids), unnest(compound_set) AS compound_id
FROM (${experiment_sets})
