-- Good lines per key on each side and the rows they join to.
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
)
, a AS (SELECT product_id, count(*) AS n FROM gp GROUP BY product_id)
, b AS (SELECT product_id, count(*) AS n FROM gq GROUP BY product_id)
SELECT coalesce(a.product_id, b.product_id) AS product_id, coalesce(a.n, 0) AS price_lines,
       coalesce(b.n, 0) AS product_lines, coalesce(a.n, 0) * coalesce(b.n, 0) AS joined_rows
FROM a FULL OUTER JOIN b ON a.product_id = b.product_id
