-- Catalogue city ids that reach no profile, and why.
WITH ids AS (
  SELECT city_id, min(city) AS city FROM cities WHERE city_id IS NOT NULL GROUP BY city_id
), located AS (
  SELECT DISTINCT rs_city_id FROM city_bridge WHERE rs_city_id IS NOT NULL
), inhabited AS (
  SELECT DISTINCT b.rs_city_id FROM city_bridge b JOIN users u ON u.id_location = b.ok_city_id
)
SELECT city_id, city,
       CASE WHEN city_id NOT IN (SELECT rs_city_id FROM located) THEN 'no_location' ELSE 'no_users' END AS reason
FROM ids
WHERE city_id NOT IN (SELECT rs_city_id FROM inhabited WHERE rs_city_id IS NOT NULL)
