-- Catalogue products that never have a readable price, with their names and price rows.
WITH catalogue AS (
  SELECT product_id, list_sort(list(DISTINCT product) FILTER (WHERE product IS NOT NULL)) AS names
  FROM products WHERE product_id IS NOT NULL GROUP BY product_id
), figures AS (
  SELECT product_id, count(*) AS price_rows,
         count(TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT)) AS readable_rows
  FROM prices WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT c.product_id, coalesce(c.names, []) AS names, coalesce(f.price_rows, 0) AS price_rows
FROM catalogue c LEFT JOIN figures f ON f.product_id = c.product_id
WHERE coalesce(f.readable_rows, 0) = 0
