-- Places without a listed coordinate, with the ZIP code of the nearest listed one on a flat map.
WITH l AS (SELECT DISTINCT lat, lon, CAST(zipcode AS INTEGER) AS zip, CAST(round(lat * 10000) AS BIGINT) AS y, CAST(round(lon * 10000) AS BIGINT) AS x
  FROM geocode WHERE regexp_full_match(zipcode, '[0-9]{5}')),
p AS (SELECT lat, lon, count(*) AS reports, CAST(round(lat * 10000) AS BIGINT) AS y, CAST(round(lon * 10000) AS BIGINT) AS x
  FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) GROUP BY lat, lon),
m AS (SELECT * FROM p ANTI JOIN l USING (lat, lon)),
n AS (SELECT m.lat, m.lon, min(struct_pack(gap := pow((m.y - l.y) * 1112.0::DOUBLE, 2) + pow((m.x - l.x) * 923.0::DOUBLE, 2), zip := l.zip)) AS best FROM m, l GROUP BY ALL)
SELECT m.lat, m.lon, m.reports, n.best.zip AS zipcode, sqrt(n.best.gap) / 100 AS distance_m FROM m LEFT JOIN n USING (lat, lon)
