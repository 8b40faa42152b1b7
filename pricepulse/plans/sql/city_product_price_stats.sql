-- Row counts and price statistics of every (city, product) pair.
WITH parsed AS (
  SELECT rs_city_id, product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price FROM prices
  WHERE product_id IS NOT NULL AND rs_city_id IS NOT NULL
)
SELECT rs_city_id, product_id, count(*) AS price_rows, count(price) AS readable_rows,
       CAST(min(price) AS DECIMAL(11,2)) AS min_price,
       CAST(max(price) AS DECIMAL(11,2)) AS max_price,
       CAST(avg(price) AS DECIMAL(11,2)) AS avg_price
FROM parsed GROUP BY rs_city_id, product_id
