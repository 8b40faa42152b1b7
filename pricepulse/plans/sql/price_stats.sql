-- Lowest, highest and mean float price of each watched product, two places.
WITH watched AS (
  SELECT product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price
  FROM prices
  WHERE product_id IN (SELECT product_id FROM watchlist WHERE product_id IS NOT NULL)
)
SELECT product_id,
       CAST(min(price) AS DECIMAL(11,2)) AS min_price,
       CAST(max(price) AS DECIMAL(11,2)) AS max_price,
       CAST(avg(price) AS DECIMAL(11,2)) AS avg_price
FROM watched
GROUP BY product_id
