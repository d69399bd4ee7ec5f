WITH delays AS (
  SELECT started_at::DATE AS day,
         floor((epoch_us(received_at) - epoch_us(started_at)) / 1000000)::BIGINT AS delay
  FROM user_experiments
  WHERE started_at IS NOT NULL
)
SELECT day, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > 86400) AS late_1d, count(*) FILTER (delay > 604800) AS late_7d,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
