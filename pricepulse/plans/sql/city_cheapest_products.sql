-- Per named city, the catalogue products at its lowest readable price.
WITH named AS (
  SELECT c.city, c.city_id, p.product_id, pr.product, p.price
  FROM cities c
  JOIN (SELECT rs_city_id, product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price FROM prices) p
    ON p.rs_city_id = c.city_id
  JOIN products pr ON pr.product_id = p.product_id
  WHERE c.city IS NOT NULL AND p.product_id IS NOT NULL AND p.price IS NOT NULL
)
SELECT city, product_id, product, price
FROM named
WHERE price = (SELECT min(n2.price) FROM named n2 WHERE n2.city = named.city)
