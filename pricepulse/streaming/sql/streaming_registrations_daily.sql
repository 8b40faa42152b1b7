-- Distinct profiles per UTC day of their earliest registration time.
WITH firsts AS (
  SELECT user_id, min(create_date) AS ms FROM users
  WHERE user_id IS NOT NULL AND create_date IS NOT NULL GROUP BY user_id
)
SELECT CAST(DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS DATE) AS day, count(*) AS registrations
FROM firsts GROUP BY 1
