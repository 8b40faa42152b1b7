-- Mean ratio of local to overall mean price per city, over watched products.
WITH rows_ AS (
  SELECT rs_city_id, product_id, CAST(TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS DOUBLE) AS price
  FROM prices
  WHERE product_id IN (SELECT product_id FROM watchlist WHERE product_id IS NOT NULL)
), readable AS (
  SELECT * FROM rows_ WHERE price IS NOT NULL AND rs_city_id IS NOT NULL
), overall AS (
  SELECT product_id, avg(price) AS overall_mean FROM readable GROUP BY product_id
), local_ AS (
  SELECT rs_city_id, product_id, avg(price) AS local_mean FROM readable GROUP BY rs_city_id, product_id
)
SELECT l.rs_city_id, count(*) AS products, avg(l.local_mean / o.overall_mean) AS price_index
FROM local_ l JOIN overall o ON o.product_id = l.product_id
WHERE o.overall_mean <> 0
GROUP BY l.rs_city_id
