SELECT DISTINCT * EXCLUDE (received_at) FROM user_experiments
