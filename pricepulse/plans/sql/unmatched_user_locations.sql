-- Profile locations absent from the crosswalk, with rows and distinct users.
SELECT id_location, count(*) AS user_rows, count(DISTINCT user_id) AS distinct_users
FROM users
WHERE id_location IS NOT NULL
  AND id_location NOT IN (SELECT ok_city_id FROM city_bridge WHERE ok_city_id IS NOT NULL)
GROUP BY id_location
