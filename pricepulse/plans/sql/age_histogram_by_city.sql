-- Resident rows per whole-year age per catalogue city name.
SELECT c.city, CAST(trunc((19291 - u.birth_date) / 365.25) AS INTEGER) AS age_years,
       count(*) AS residents
FROM cities c
JOIN city_bridge b ON b.rs_city_id = c.city_id
JOIN users u ON u.id_location = b.ok_city_id
GROUP BY 1, 2
