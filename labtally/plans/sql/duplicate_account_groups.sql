WITH nodes AS (SELECT DISTINCT user_id AS node FROM lab_users WHERE user_id IS NOT NULL),
addresses AS (
  SELECT user_id, translate(
    trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
  ) AS address
  FROM lab_users
  WHERE user_id IS NOT NULL AND contains(email, '@')
),
links AS (
  SELECT a.user_id AS one, b.user_id AS other FROM addresses a JOIN addresses b USING (address)
)
SELECT node AS user_id, component AS group_id, size AS group_size FROM (${connected_components})
