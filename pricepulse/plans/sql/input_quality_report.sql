-- Null, unreadable, dangling and repeated row counts of prices and users.
WITH p AS (
  SELECT
    count(*) FILTER (WHERE rs_city_id IS NULL) AS null_city_id,
    count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
    count(*) FILTER (WHERE price IS NULL) AS null_price,
    count(*) FILTER (WHERE price IS NOT NULL AND TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) IS NULL) AS unreadable_price,
    count(*) FILTER (WHERE rs_city_id IS NOT NULL AND rs_city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)) AS unknown_city,
    count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS unknown_product,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prices)) AS repeated_rows
  FROM prices
), u AS (
  SELECT
    count(*) FILTER (WHERE id_location IS NULL) AS null_location,
    count(*) FILTER (WHERE id_location IS NOT NULL AND id_location NOT IN (SELECT ok_city_id FROM city_bridge WHERE ok_city_id IS NOT NULL)) AS unmatched_location,
    count(*) FILTER (WHERE gender IS NULL) AS null_gender,
    count(*) FILTER (WHERE birth_date IS NULL) AS null_birth_date,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS repeated_rows,
    count(user_id) - count(DISTINCT user_id) AS repeated_user_id
  FROM users
)
SELECT 'prices' AS table_name, check_name, CAST(bad_rows AS BIGINT) AS bad_rows
FROM (UNPIVOT p ON COLUMNS(*) INTO NAME check_name VALUE bad_rows)
UNION ALL
SELECT 'users', check_name, CAST(bad_rows AS BIGINT)
FROM (UNPIVOT u ON COLUMNS(*) INTO NAME check_name VALUE bad_rows)
