WITH cohorts AS (
  SELECT user_id, date_trunc('month', min(stored))::DATE AS cohort
  FROM (${parse_signup_date})
  WHERE user_id IS NOT NULL AND stored IS NOT NULL
  GROUP BY user_id
)
SELECT cohort, date_diff('month', cohort, date_trunc('month', started_at))::INTEGER AS month_offset,
       cohort_size, count(DISTINCT user_id) AS active_users, count(*) AS experiment_count,
       active_users / cohort_size AS active_share
FROM user_experiments JOIN cohorts USING (user_id)
JOIN (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort)
WHERE started_at >= cohort
GROUP BY cohort, month_offset, cohort_size
