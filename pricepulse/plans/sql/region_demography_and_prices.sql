-- Demography of each login region beside the mean price level of its cities.
WITH grouped AS (
  SELECT login_region, count(*) AS user_rows, count(gender) AS user_cnt,
         sum(19291 - birth_date) AS days, count(birth_date) AS born,
         count(*) FILTER (WHERE gender = 1) AS men_cnt,
         count(*) FILTER (WHERE gender = 2) AS women_cnt
  FROM users GROUP BY login_region
), rows_ AS (
  SELECT rs_city_id, product_id, CAST(TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS DOUBLE) AS price
  FROM prices
  WHERE product_id IN (SELECT product_id FROM watchlist WHERE product_id IS NOT NULL)
), readable AS (
  SELECT * FROM rows_ WHERE price IS NOT NULL AND rs_city_id IS NOT NULL
), overall AS (
  SELECT product_id, avg(price) AS overall_mean FROM readable GROUP BY product_id
), local_ AS (
  SELECT rs_city_id, product_id, avg(price) AS local_mean FROM readable GROUP BY rs_city_id, product_id
), levels AS (
  SELECT rs_city_id, avg(local_mean / overall_mean) AS price_index
  FROM local_ JOIN overall USING (product_id) WHERE overall_mean <> 0 GROUP BY rs_city_id
), regions AS (
  SELECT login_region, count(*) AS cities, avg(price_index) AS price_index
  FROM (SELECT DISTINCT login_region, rs_city_id FROM region_cities) JOIN levels USING (rs_city_id) GROUP BY login_region
)
SELECT g.login_region, user_cnt, CAST(trunc(days / nullif(born, 0) / 365.25) AS INTEGER) AS age_avg,
       CAST(((200 * men_cnt + user_cnt) // (2 * nullif(user_cnt, 0))) * 0.01 AS DECIMAL(11,2)) AS men_share,
       CAST(((200 * women_cnt + user_cnt) // (2 * nullif(user_cnt, 0))) * 0.01 AS DECIMAL(11,2)) AS women_share,
       coalesce(cities, 0) AS cities, price_index
FROM grouped g LEFT JOIN regions r ON r.login_region = g.login_region
WHERE g.login_region IS NOT NULL
