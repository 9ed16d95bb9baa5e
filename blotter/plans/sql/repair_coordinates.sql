-- Missing coordinates taken from the most frequent one of the same address.
WITH r AS (SELECT dr_no, lat, lon, area, trim(regexp_replace(location, ' +', ' ', 'g'), ' ') AS address,
  coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0), false) AS located FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
c AS (SELECT area, address, lat, lon, count(*) AS n FROM r WHERE located GROUP BY ALL),
u AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY area, address ORDER BY n DESC, lat, lon) = 1)
SELECT dr_no, lat, lon, 'given' AS source FROM r WHERE located
UNION ALL SELECT dr_no, u.lat, u.lon, CASE WHEN u.n IS NULL THEN 'none' ELSE 'address' END FROM r LEFT JOIN u USING (area, address) WHERE NOT located
