-- Observed product ids missing from the catalogue.
SELECT product_id, count(*) AS price_rows,
       count(TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT)) AS readable_rows,
       count(DISTINCT rs_city_id) AS cities
FROM prices
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
