WITH institutes AS (
  SELECT user_id, min(nullif(translate(
    trim(split_part(email, '@', 2), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
  ), '')) AS domain
  FROM lab_users
  WHERE len(split(email, '@')) = 2
  GROUP BY ALL
),
placed AS (
  SELECT *, coalesce(domain, 'unknown') AS own_institute,
         strftime(received_at, '%Y-%m') AS own_month
  FROM user_experiments LEFT JOIN institutes USING (user_id)
),
levels AS (
  SELECT unnest(['institute_month', 'institute', 'month', 'total']) AS level,
         unnest([own_institute, own_institute, 'all', 'all']) AS institute,
         unnest([own_month, 'all', own_month, 'all']) AS month, user_id, experiment_run_time
  FROM placed
)
SELECT level, institute, month, count(*) AS experiment_count, count(DISTINCT user_id) AS user_count,
       TRY_CAST(coalesce(sum(experiment_run_time), 0) AS BIGINT) AS total_run_time
FROM levels
GROUP BY ALL
