WITH users AS (FROM lab_users), register AS (FROM compounds),
     experiments AS (FROM user_experiments),
     picks AS (${compatible_picks})
FROM (${joined_features})
