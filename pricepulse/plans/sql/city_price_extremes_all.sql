-- Every cheapest product paired with every dearest product of each named city.
WITH pooled AS (
  SELECT c.city, c.city_id, p.product_id, pr.product, p.price
  FROM cities c
  JOIN (SELECT rs_city_id, product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price FROM prices) p
    ON p.rs_city_id = c.city_id
  JOIN products pr ON pr.product_id = p.product_id
  WHERE c.city IS NOT NULL AND p.product_id IS NOT NULL AND p.price IS NOT NULL
), lows AS (
  SELECT city, product, price FROM pooled
  WHERE price = (SELECT min(p2.price) FROM pooled p2 WHERE p2.city = pooled.city)
), highs AS (
  SELECT city, product, price FROM pooled
  WHERE price = (SELECT max(p2.price) FROM pooled p2 WHERE p2.city = pooled.city)
)
SELECT l.city AS city_name, l.product AS cheapest_product_name,
       h.product AS most_expensive_product_name,
       CAST(h.price - l.price AS FLOAT) AS price_difference
FROM lows l JOIN highs h ON l.city = h.city
