WITH requests AS (
  SELECT *, row_number() OVER (ORDER BY edited_at, edit_id) AS step
  FROM (SELECT DISTINCT * FROM user_edits WHERE user_id IS NOT NULL)
),
resets AS (
  FROM requests WHERE verb IN ('PUT', 'DELETE') QUALIFY step = max(step) OVER (PARTITION BY user_id)
),
patches AS (
  SELECT user_id, arg_max(r.name, r.step) AS new_name, arg_max(r.email, r.step) AS new_email,
         arg_max(r.signup_date, r.step) AS new_date
  FROM requests r LEFT JOIN resets USING (user_id)
  WHERE r.verb = 'PATCH' AND r.step > coalesce(resets.step, 0)
  GROUP BY ALL
),
remaining AS (
  FROM lab_users ANTI JOIN resets USING (user_id)
  UNION ALL SELECT user_id, name, email, signup_date FROM resets WHERE verb = 'PUT'
)
SELECT user_id, coalesce(new_name, name) AS name, coalesce(new_email, email) AS email,
       coalesce(new_date, signup_date) AS signup_date
FROM remaining LEFT JOIN patches USING (user_id)
