WITH experiments AS (FROM user_experiments)
${compatible_picks}
