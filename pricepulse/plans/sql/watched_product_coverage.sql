-- Rows, readable rows and cities behind each watched product, and catalogue membership.
WITH ids AS (SELECT DISTINCT product_id FROM watchlist WHERE product_id IS NOT NULL),
parsed AS (
  SELECT rs_city_id, product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price FROM prices
), figures AS (
  SELECT product_id, count(*) AS price_rows, count(price) AS readable_rows,
         count(DISTINCT CASE WHEN price IS NOT NULL THEN rs_city_id END) AS cities
  FROM parsed GROUP BY product_id
)
SELECT i.product_id, coalesce(f.price_rows, 0) AS price_rows,
       coalesce(f.readable_rows, 0) AS readable_rows, coalesce(f.cities, 0) AS cities,
       i.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS in_catalogue
FROM ids i LEFT JOIN figures f ON f.product_id = i.product_id
