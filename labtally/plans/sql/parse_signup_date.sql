WITH texts AS (SELECT user_id, signup_date AS value FROM lab_users)
SELECT user_id, value AS signup_date, as_date AS stored, epoch_ms(as_date) AS exported
FROM (${parsed_values})
