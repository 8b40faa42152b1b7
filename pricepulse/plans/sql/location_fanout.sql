-- Locations mapped to two or more price cities by the crosswalk.
SELECT ok_city_id,
       list_sort(list(DISTINCT rs_city_id) FILTER (WHERE rs_city_id IS NOT NULL)) AS city_ids,
       count(*) AS bridge_rows
FROM city_bridge WHERE ok_city_id IS NOT NULL
GROUP BY ok_city_id
HAVING count(DISTINCT rs_city_id) >= 2
