-- Monthly growth factor of each product: one slope per product, one level per outlet.
WITH versions AS (
  SELECT *, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS readable
  FROM price_quotes
  WHERE outlet_id IS NOT NULL AND rs_city_id IS NOT NULL AND product_id IS NOT NULL AND observed_day IS NOT NULL
), latest AS (
  SELECT outlet_id, rs_city_id, product_id, observed_day,
         CAST(first(readable ORDER BY delivered_at DESC NULLS LAST, readable DESC NULLS LAST) AS DOUBLE) AS price
  FROM versions GROUP BY ALL HAVING price > 0
), centred AS (
  SELECT product_id, outlet_id, rs_city_id,
         observed_day - avg(observed_day) OVER outlet AS x, ln(price) - avg(ln(price)) OVER outlet AS y
  FROM latest WINDOW outlet AS (PARTITION BY product_id, outlet_id, rs_city_id)
)
SELECT product_id, count(*) AS quotes, count(DISTINCT (outlet_id, rs_city_id)) AS outlets,
       CASE WHEN sum(x * x) > 0 THEN exp(30.4375 * sum(x * y) / sum(x * x)) END AS monthly_factor
FROM centred GROUP BY product_id
