-- Mean distance to the responsible station by division.
WITH r AS (SELECT row_number() OVER () AS rid, dr_no, CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area_int, CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, lat, lon
           FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE weapon_used_cd BETWEEN 100 AND 199),
s AS (SELECT prec AS precinct, division, y AS lat, x AS lon FROM police_stations),
a AS (SELECT r.*, s.precinct, s.division, (2 * atan2(sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2))), sqrt(((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)))) * 6378.137 * (1 + (1 / 298.257223563) * (
  (3 * sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2)) * ((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2))) / greatest(atan2(sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2))), sqrt(((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)))), 1e-300) - 1) * pow(sin(radians((r.lat + s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) / greatest(2 * ((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)), 1e-300)
  - (3 * sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2)) * ((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2))) / greatest(atan2(sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2))), sqrt(((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)))), 1e-300) + 1) * (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lat - s.lat) / 2)), 2) / greatest(2 * (pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2)), 1e-300)))) AS distance_km FROM r JOIN s ON r.area_int = s.precinct)
SELECT division, avg(distance_km) AS avg_distance_km, count(*) AS incidents FROM a GROUP BY division ORDER BY incidents DESC, division
