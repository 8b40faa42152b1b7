-- Demography of each qualifying city name, in integer arithmetic for exact rounding.
WITH parsed AS (
  SELECT rs_city_id, product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price FROM prices
), stats AS (
  SELECT product_id, CAST(avg(price) AS DECIMAL(11,2)) AS avg_price
  FROM parsed
  WHERE product_id IN (SELECT product_id FROM watchlist WHERE product_id IS NOT NULL)
  GROUP BY product_id
), qualifying AS (
  SELECT DISTINCT p.rs_city_id
  FROM parsed p JOIN stats s ON p.product_id = s.product_id
  WHERE CAST(p.price AS DOUBLE) > CAST(s.avg_price AS DOUBLE) AND p.rs_city_id IS NOT NULL
), grouped AS (
  SELECT c.city, count(u.gender) AS user_cnt,
         sum(19291 - u.birth_date) AS days, count(u.birth_date) AS born,
         count(*) FILTER (WHERE u.gender = 1) AS men_cnt,
         count(*) FILTER (WHERE u.gender = 2) AS women_cnt
  FROM qualifying q
  JOIN cities c ON c.city_id = q.rs_city_id
  JOIN city_bridge b ON b.rs_city_id = q.rs_city_id
  JOIN users u ON u.id_location = b.ok_city_id
  GROUP BY c.city
)
SELECT city, user_cnt,
       CAST(trunc(days / nullif(born, 0) / 365.25) AS INTEGER) AS age_avg,
       men_cnt, women_cnt,
       CAST(((200 * men_cnt + user_cnt) // (2 * nullif(user_cnt, 0))) * 0.01 AS DECIMAL(11,2)) AS men_share,
       CAST(((200 * women_cnt + user_cnt) // (2 * nullif(user_cnt, 0))) * 0.01 AS DECIMAL(11,2)) AS women_share
FROM grouped
