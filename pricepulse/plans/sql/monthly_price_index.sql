-- Month-on-month price index of each city over the same items, and its running product.
WITH versions AS (
  SELECT *, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS readable
  FROM price_quotes
  WHERE outlet_id IS NOT NULL AND rs_city_id IS NOT NULL AND product_id IS NOT NULL AND observed_day IS NOT NULL
), latest AS (
  SELECT outlet_id, rs_city_id, product_id, observed_day,
         CAST(first(readable ORDER BY delivered_at DESC NULLS LAST, readable DESC NULLS LAST) AS DOUBLE) AS price
  FROM versions GROUP BY ALL HAVING price > 0
), monthly AS (
  SELECT rs_city_id, outlet_id, product_id,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(observed_day AS INTEGER)) AS DATE) AS month, avg(price) AS price
  FROM latest GROUP BY ALL
), indices AS (
  SELECT now.rs_city_id, now.month, count(*) AS items, exp(avg(ln(now.price / before.price))) AS price_index
  FROM monthly now JOIN monthly before
    ON now.rs_city_id = before.rs_city_id AND now.outlet_id = before.outlet_id AND now.product_id = before.product_id
   AND before.month = now.month - INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT *, exp(sum(ln(price_index)) OVER (PARTITION BY rs_city_id ORDER BY month)) AS chained_index FROM indices
