-- Good shop price lines as integer key and opaque price text.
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
)
SELECT product_id, value AS price FROM pc WHERE reason IS NULL
