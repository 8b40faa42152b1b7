-- Shop prices beside the observed mean prices of the catalogue products named most alike.
WITH p AS (
  SELECT line, stripped, fields,
         CASE WHEN regexp_full_match(fields[1], '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
              THEN TRY_CAST(trim(fields[1], ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS product_id,
         regexp_replace(fields[2], '[ \t\n\v\f\r]+$', '') AS value
  FROM (
    SELECT line, stripped, string_split(stripped, ';') AS fields
    FROM (SELECT line, regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS stripped FROM shop_price_lines)
  )
), pc AS (
  SELECT *, CASE WHEN strpos(stripped, ';') = 0 THEN 'no_separator'
              WHEN product_id IS NULL THEN 'bad_key'
              WHEN value = '' THEN 'empty_value'
              WHEN strpos(value, chr(9)) > 0 THEN 'tab_in_price'
         END AS reason FROM p
), q AS (
  SELECT line, stripped, fields,
         CASE WHEN regexp_full_match(fields[1], '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
              THEN TRY_CAST(trim(fields[1], ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS product_id,
         regexp_replace(fields[2], '[ \t\n\v\f\r]+$', '') AS value
  FROM (
    SELECT line, stripped, string_split(stripped, chr(9)) AS fields
    FROM (SELECT line, regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS stripped FROM shop_product_lines)
  )
), qc AS (
  SELECT *, CASE WHEN strpos(stripped, chr(9)) = 0 THEN 'no_separator'
              WHEN product_id IS NULL THEN 'bad_key'
              WHEN value = '' THEN 'empty_value'
         END AS reason FROM q
), gp AS (
  SELECT product_id, value AS price FROM pc WHERE reason IS NULL
), gq AS (
  SELECT product_id, value AS product FROM qc WHERE reason IS NULL
), texts AS (
  SELECT product, list_distinct(regexp_extract_all(lower(nfc_normalize(product)), '[\p{L}\p{Nd}]+')) AS words FROM (SELECT DISTINCT product FROM gq)
), catalogue AS (
  SELECT product_id, list_distinct(regexp_extract_all(lower(nfc_normalize(product)), '[\p{L}\p{Nd}]+')) AS words FROM products WHERE product_id IS NOT NULL AND product IS NOT NULL
), alike AS (
  SELECT product, product_id AS catalogue_product_id,
         max(len(list_intersect(t.words, c.words)) / len(list_distinct(list_concat(t.words, c.words)))) AS similarity
  FROM texts t JOIN catalogue c ON len(list_intersect(t.words, c.words)) > 0
  GROUP BY ALL HAVING similarity >= 0.5
), best AS (
  SELECT * FROM alike QUALIFY similarity = max(similarity) OVER (PARTITION BY product)
), means AS (
  SELECT product_id, avg(CAST(TRY_CAST(replace(CASE WHEN NOT regexp_matches(price, '[A-Za-z]') THEN price END, ',', '.') AS FLOAT) AS DOUBLE)) AS mean_price FROM prices GROUP BY product_id
)
SELECT gp.product_id AS shop_key, gq.product AS shop_product, gp.price AS shop_price, catalogue_product_id, similarity,
       mean_price, CAST(TRY_CAST(replace(CASE WHEN NOT regexp_matches(gp.price, '[A-Za-z]') THEN gp.price END, ',', '.') AS FLOAT) AS DOUBLE) / nullif(mean_price, 0) AS price_ratio
FROM gp JOIN gq ON gp.product_id = gq.product_id JOIN best ON best.product = gq.product
LEFT JOIN means ON means.product_id = catalogue_product_id
