-- Every (city row, crosswalk row, profile row) combination of the qualifying cities.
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
)
SELECT c.city, b.rs_city_id, b.ok_city_id, u.user_id, u.birth_date, u.gender
FROM qualifying q
JOIN cities c ON c.city_id = q.rs_city_id
JOIN city_bridge b ON b.rs_city_id = q.rs_city_id
JOIN users u ON u.id_location = b.ok_city_id
