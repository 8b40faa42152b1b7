-- Demography of every catalogue city name reachable through the crosswalk.
WITH grouped AS (
  SELECT c.city, count(u.gender) AS user_cnt,
         sum(19291 - u.birth_date) AS days, count(u.birth_date) AS born,
         count(*) FILTER (WHERE u.gender = 1) AS men_cnt,
         count(*) FILTER (WHERE u.gender = 2) AS women_cnt
  FROM cities c
  JOIN city_bridge b ON b.rs_city_id = c.city_id
  JOIN users u ON u.id_location = b.ok_city_id
  GROUP BY c.city
)
SELECT city, user_cnt,
       CAST(trunc(days / nullif(born, 0) / 365.25) AS INTEGER) AS age_avg,
       men_cnt, women_cnt,
       CAST(((200 * men_cnt + user_cnt) // (2 * nullif(user_cnt, 0))) * 0.01 AS DECIMAL(11,2)) AS men_share,
       CAST(((200 * women_cnt + user_cnt) // (2 * nullif(user_cnt, 0))) * 0.01 AS DECIMAL(11,2)) AS women_share
FROM grouped
