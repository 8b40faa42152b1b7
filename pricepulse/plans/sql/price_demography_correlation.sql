-- Correlation of each watched product's local prices with the residents' age and share of women.
WITH residents AS (
  SELECT rs_city_id, avg(19291 - birth_date) AS age, count(*) FILTER (gender = 2) / nullif(count(gender), 0) AS women_share
  FROM city_bridge JOIN users ON id_location = ok_city_id
  WHERE rs_city_id IS NOT NULL GROUP BY rs_city_id
), local_ AS (
  SELECT rs_city_id, product_id,
         avg(CAST(TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS DOUBLE)) AS price
  FROM prices WHERE product_id IN (SELECT product_id FROM watchlist WHERE product_id IS NOT NULL)
  GROUP BY ALL HAVING price IS NOT NULL
)
SELECT product_id, count(*) AS cities,
       CASE WHEN min(price) < max(price) AND min(age) < max(age) THEN corr(price, age) END AS age_correlation,
       CASE WHEN min(price) < max(price) AND min(women_share) < max(women_share) THEN corr(price, women_share) END AS women_correlation
FROM local_ JOIN residents USING (rs_city_id)
WHERE age IS NOT NULL AND women_share IS NOT NULL
GROUP BY product_id HAVING count(*) >= 3
