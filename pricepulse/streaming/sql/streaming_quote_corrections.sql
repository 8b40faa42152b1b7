-- Every price quote at its latest delivered value.
WITH versions AS (
  SELECT *, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS readable
  FROM price_quotes
  WHERE outlet_id IS NOT NULL AND rs_city_id IS NOT NULL AND product_id IS NOT NULL AND observed_day IS NOT NULL
)
SELECT outlet_id, rs_city_id, product_id, observed_day,
       first(readable ORDER BY delivered_at DESC NULLS LAST, readable DESC NULLS LAST) AS price,
       first(readable ORDER BY delivered_at ASC NULLS FIRST, readable DESC NULLS LAST) AS first_price,
       count(*) AS deliveries
FROM versions GROUP BY ALL
