-- City names standing for several ids, exactly or after NFC, trimming and lower-casing.
WITH named AS (
  SELECT DISTINCT city, city_id, lower(trim(nfc_normalize(city))) AS name_key
  FROM cities WHERE city IS NOT NULL AND city_id IS NOT NULL
), per_spelling AS (
  SELECT name_key, city, count(DISTINCT city_id) AS ids FROM named GROUP BY name_key, city
)
SELECT n.name_key, list_sort(list(DISTINCT n.city_id)) AS city_ids,
       list_sort(list(DISTINCT n.city)) AS spellings,
       max(s.ids) >= 2 AS exact_collision
FROM named n JOIN per_spelling s ON s.name_key = n.name_key AND s.city = n.city
GROUP BY n.name_key
HAVING count(DISTINCT n.city_id) >= 2
