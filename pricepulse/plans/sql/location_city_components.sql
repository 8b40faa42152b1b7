-- Components of the location/city crosswalk graph from its transitive closure.
WITH RECURSIVE edges AS (
  SELECT DISTINCT ok_city_id AS loc, rs_city_id AS city
  FROM city_bridge WHERE ok_city_id IS NOT NULL AND rs_city_id IS NOT NULL
), reach(loc, city) AS (
  SELECT loc, city FROM edges
  UNION
  SELECT r.loc, e2.city
  FROM reach r JOIN edges e1 ON e1.city = r.city JOIN edges e2 ON e2.loc = e1.loc
), comp AS (
  SELECT loc, min(city) AS component_id, count(DISTINCT city) AS component_cities
  FROM reach GROUP BY loc
)
SELECT loc AS ok_city_id, CAST(component_id AS INTEGER) AS component_id, component_cities,
       count(*) OVER (PARTITION BY component_id) AS component_locations
FROM comp
