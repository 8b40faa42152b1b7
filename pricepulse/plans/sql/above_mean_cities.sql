-- Distinct city ids with an above-mean watched price, and the products putting them there.
WITH parsed AS (
  SELECT rs_city_id, product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price FROM prices
), stats AS (
  SELECT product_id, CAST(avg(price) AS DECIMAL(11,2)) AS avg_price
  FROM parsed
  WHERE product_id IN (SELECT product_id FROM watchlist WHERE product_id IS NOT NULL)
  GROUP BY product_id
)
SELECT p.rs_city_id, count(DISTINCT p.product_id) AS products_above
FROM parsed p JOIN stats s ON p.product_id = s.product_id
WHERE s.avg_price IS NOT NULL AND CAST(p.price AS DOUBLE) > CAST(s.avg_price AS DOUBLE)
  AND p.rs_city_id IS NOT NULL
GROUP BY p.rs_city_id
