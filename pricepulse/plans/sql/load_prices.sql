-- Every price row with its text and the text read as a 32-bit float.
SELECT rs_city_id, product_id, price AS price_text,
       TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS price
FROM prices
