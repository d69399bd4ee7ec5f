WITH users AS (${ingest_user_files}), register AS (${ingest_compound_files}),
     experiments AS (${ingest_experiment_files})
FROM (${derived_features})
