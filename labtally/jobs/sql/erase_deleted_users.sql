WITH deleted AS (
  SELECT user_id FROM user_edits
  WHERE user_id IS NOT NULL AND verb IN ('PUT', 'DELETE')
  GROUP BY user_id
  HAVING last(verb ORDER BY edited_at, edit_id) = 'DELETE'
),
texts (value) AS (
  FROM deleted UNION SELECT user_id FROM lab_users UNION SELECT user_id FROM user_experiments
),
parsed AS (${parsed_values}),
erased AS (
  SELECT value AS user_id FROM parsed
  WHERE value IN (FROM deleted)
     OR as_integer IN (SELECT as_integer FROM parsed WHERE value IN (FROM deleted))
),
users AS (FROM lab_users ANTI JOIN erased USING (user_id)),
register AS (FROM compounds),
experiments AS (FROM user_experiments ANTI JOIN erased USING (user_id))
FROM (${derived_features})
