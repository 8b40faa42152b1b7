-- Good shop product lines as integer key and opaque product text.
WITH q AS (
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
)
SELECT product_id, value AS product FROM qc WHERE reason IS NULL
