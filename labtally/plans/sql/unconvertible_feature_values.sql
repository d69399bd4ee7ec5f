WITH texts AS (
  UNPIVOT (SELECT user_id, compound_id, signup_date FROM (${join_features}))
  ON user_id, compound_id, signup_date INTO NAME column_name VALUE value
)
SELECT DISTINCT column_name, value,
       if(column_name = 'signup_date', 'not_a_date', 'not_an_integer') AS reason
FROM (${parsed_values})
WHERE if(column_name = 'signup_date', value <> '' AND as_date IS NULL, as_integer IS NULL)
