-- Demography of all profile rows per login region.
WITH grouped AS (
  SELECT login_region, count(*) AS user_rows, count(gender) AS user_cnt,
         sum(19291 - birth_date) AS days, count(birth_date) AS born,
         count(*) FILTER (WHERE gender = 1) AS men_cnt,
         count(*) FILTER (WHERE gender = 2) AS women_cnt
  FROM users GROUP BY login_region
)
SELECT login_region, user_rows, user_cnt,
       CAST(trunc(days / nullif(born, 0) / 365.25) AS INTEGER) AS age_avg,
       men_cnt, women_cnt,
       CAST(((200 * men_cnt + user_cnt) // (2 * nullif(user_cnt, 0))) * 0.01 AS DECIMAL(11,2)) AS men_share,
       CAST(((200 * women_cnt + user_cnt) // (2 * nullif(user_cnt, 0))) * 0.01 AS DECIMAL(11,2)) AS women_share
FROM grouped
