-- Reports per nearest station and report year, with the firearm ones.
WITH r AS (SELECT row_number() OVER () AS rid, CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, weapon_used_cd, lat, lon FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
s AS (SELECT prec AS precinct, division, y AS lat, x AS lon FROM police_stations),
p AS (SELECT r.rid, r.year, r.weapon_used_cd, s.precinct, s.division,
             row_number() OVER (PARTITION BY r.rid ORDER BY (2 * atan2(sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2))), sqrt(((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)))) * 6378.137 * (1 + (1 / 298.257223563) * (
  (3 * sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2)) * ((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2))) / greatest(atan2(sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2))), sqrt(((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)))), 1e-300) - 1) * pow(sin(radians((r.lat + s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) / greatest(2 * ((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)), 1e-300)
  - (3 * sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2)) * ((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2))) / greatest(atan2(sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2))), sqrt(((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)))), 1e-300) + 1) * (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lat - s.lat) / 2)), 2) / greatest(2 * (pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2)), 1e-300)))), s.precinct) AS k
      FROM r, s WHERE r.year IS NOT NULL AND r.lat IS NOT NULL AND r.lon IS NOT NULL)
SELECT precinct, division, year, count(*) AS reports, count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS firearm
FROM p WHERE k = 1 GROUP BY 1, 2, 3
