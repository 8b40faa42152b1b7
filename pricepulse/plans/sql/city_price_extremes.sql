-- Cheapest and dearest product pairs of the demographically extreme cities.
WITH demo AS (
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
), bounds AS (
  SELECT max(age_avg) AS hi_age, min(age_avg) AS lo_age,
         max(men_share) AS hi_men, max(women_share) AS hi_women
  FROM demo
), extreme AS (
  SELECT DISTINCT d.city FROM demo d, bounds b
  WHERE d.age_avg = b.hi_age OR d.age_avg = b.lo_age OR d.men_share = b.hi_men OR d.women_share = b.hi_women
), named AS (
  SELECT c.city, c.city_id, p.product_id, pr.product, p.price
  FROM cities c
  JOIN (SELECT rs_city_id, product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price FROM prices) p
    ON p.rs_city_id = c.city_id
  JOIN products pr ON pr.product_id = p.product_id
  WHERE c.city IS NOT NULL AND p.product_id IS NOT NULL AND p.price IS NOT NULL
), pooled AS (
  SELECT * FROM named WHERE city IN (SELECT city FROM extreme)
), lows AS (
  SELECT city, product, price FROM pooled
  WHERE price = (SELECT min(p2.price) FROM pooled p2 WHERE p2.city = pooled.city)
), highs AS (
  SELECT city, product, price FROM pooled
  WHERE price = (SELECT max(p2.price) FROM pooled p2 WHERE p2.city = pooled.city)
)
SELECT l.city AS city_name, l.product AS cheapest_product_name,
       h.product AS most_expensive_product_name,
       CAST(h.price - l.price AS FLOAT) AS price_difference
FROM lows l JOIN highs h ON l.city = h.city
