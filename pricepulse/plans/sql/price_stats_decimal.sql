-- Exact decimal statistics of each watched product; the mean is rounded half up in whole cents.
WITH watched AS (
  SELECT product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS DECIMAL(18,4)) AS price
  FROM prices
  WHERE product_id IN (SELECT product_id FROM watchlist WHERE product_id IS NOT NULL)
), sums AS (
  SELECT product_id, min(price) AS lo, max(price) AS hi,
         CAST(sum(price) * 10000 AS HUGEINT) AS units, count(price) AS n
  FROM watched GROUP BY product_id
)
SELECT product_id,
       CAST(lo AS DECIMAL(11,2)) AS min_price,
       CAST(hi AS DECIMAL(11,2)) AS max_price,
       CAST(((2 * units + 100 * n) // (200 * nullif(n, 0))) * 0.01 AS DECIMAL(11,2)) AS avg_price
FROM sums
