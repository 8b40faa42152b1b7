-- Locations with at least one percent of the located profile rows (exact counts).
WITH counts AS (
  SELECT id_location, count(*) AS approx_rows FROM users WHERE id_location IS NOT NULL GROUP BY id_location
), total AS (SELECT sum(approx_rows) AS total_rows FROM counts)
SELECT c.id_location, c.approx_rows, CAST(t.total_rows AS BIGINT) AS total_rows,
       c.approx_rows / t.total_rows AS share
FROM counts c, total t
WHERE c.approx_rows >= 0.01 * t.total_rows
