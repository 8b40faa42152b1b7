-- Distinct profiles per UTC month of their earliest registration time.
WITH firsts AS (
  SELECT user_id, min(create_date) AS ms FROM users
  WHERE user_id IS NOT NULL AND create_date IS NOT NULL GROUP BY user_id
), months AS (
  SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER)) AS DATE) AS month
  FROM firsts
)
SELECT month, month > DATE '2022-10-01' AS after_as_of, count(*) AS registrations
FROM months GROUP BY month
