-- Parsed price rows whose product is on the watchlist (a semi join).
SELECT rs_city_id, product_id, TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price
FROM prices
WHERE product_id IN (SELECT product_id FROM watchlist WHERE product_id IS NOT NULL)
