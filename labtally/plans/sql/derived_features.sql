-- Building block. Reads relations named users, register and experiments.
WITH picks AS (${compatible_picks}), joined AS (${joined_features})
${converted_features}
