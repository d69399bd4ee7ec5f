WITH experiments AS (FROM user_experiments)
${token_counts}
