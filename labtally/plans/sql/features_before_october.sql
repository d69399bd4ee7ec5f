WITH users AS (FROM lab_users), register AS (FROM compounds),
     experiments AS (FROM user_experiments WHERE received_at < TIMESTAMP '2025-10-01')
FROM (${derived_features})
