-- Building block. Reads a relation named joined.
SELECT * REPLACE (
  CASE WHEN regexp_full_match(user_id, ' *[+-]?[0-9]+ *')
       THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(compound_id, ' *[+-]?[0-9]+ *')
       THEN TRY_CAST(compound_id AS BIGINT) END AS compound_id,
  CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signup_date >= '0001'
       THEN TRY_CAST(signup_date AS TIMESTAMP) END AS signup_date
)
FROM joined
