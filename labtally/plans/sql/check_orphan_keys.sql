WITH picks AS (${top_compound_compat}),
experimenters AS (
  SELECT DISTINCT user_id, true AS ran FROM user_experiments WHERE user_id IS NOT NULL
)
SELECT if(ran, 'no_compound_list', 'idle_user') AS reason, user_id, NULL AS compound_id, name
FROM (FROM lab_users FULL JOIN experimenters USING (user_id)) ANTI JOIN picks USING (user_id)
UNION ALL
SELECT 'unpicked_compound', NULL, compound_id, compound_name
FROM compounds ANTI JOIN picks USING (compound_id)
