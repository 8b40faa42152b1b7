-- Rows and readable rows per way of writing the price text.
WITH classed AS (
  SELECT CASE
           WHEN price IS NULL THEN 'null'
           WHEN regexp_matches(price, '^\s|\s$') THEN 'padded'
           WHEN regexp_full_match(price, '[0-9]+,[0-9]+') THEN 'comma_decimal'
           WHEN regexp_full_match(price, '[0-9]+\.[0-9]+') THEN 'dot_decimal'
           WHEN regexp_full_match(price, '[0-9]+') THEN 'integer'
           WHEN regexp_full_match(price, '[0-9]([0-9 .,]*[0-9])?') THEN 'grouped'
           ELSE 'other'
         END AS format,
         TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS parsed
  FROM prices
)
SELECT format, count(*) AS rows, count(parsed) AS readable FROM classed GROUP BY format
