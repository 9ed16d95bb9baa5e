-- Caseload of the station that answered for each report's area on the report day.
WITH r AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, CAST(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS DATE) AS day, weapon_used_cd BETWEEN 100 AND 199 AS armed, lat, lon FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
h AS (SELECT area, prec, valid_from, lead(valid_from) OVER (PARTITION BY area ORDER BY valid_from) AS valid_to FROM station_history),
m AS (SELECT CAST(h.prec AS INTEGER) AS precinct, CAST(year(day) AS INTEGER) AS year, r.area, armed, lat, lon FROM r LEFT JOIN h ON r.area = h.area AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)),
d AS (SELECT m.*, s.division, CASE WHEN armed THEN (2 * atan2(sqrt((pow(sin(radians((m.lat - s.y) / 2)), 2) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + (1 - pow(sin(radians((m.lat + s.y) / 2)), 2)) * pow(sin(radians((m.lon - s.x) / 2)), 2))), sqrt(((1 - pow(sin(radians((m.lat - s.y) / 2)), 2)) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + pow(sin(radians((m.lat + s.y) / 2)), 2) * pow(sin(radians((m.lon - s.x) / 2)), 2)))) * 6378.137 * (1 + (1 / 298.257223563) * (
  (3 * sqrt((pow(sin(radians((m.lat - s.y) / 2)), 2) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + (1 - pow(sin(radians((m.lat + s.y) / 2)), 2)) * pow(sin(radians((m.lon - s.x) / 2)), 2)) * ((1 - pow(sin(radians((m.lat - s.y) / 2)), 2)) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + pow(sin(radians((m.lat + s.y) / 2)), 2) * pow(sin(radians((m.lon - s.x) / 2)), 2))) / greatest(atan2(sqrt((pow(sin(radians((m.lat - s.y) / 2)), 2) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + (1 - pow(sin(radians((m.lat + s.y) / 2)), 2)) * pow(sin(radians((m.lon - s.x) / 2)), 2))), sqrt(((1 - pow(sin(radians((m.lat - s.y) / 2)), 2)) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + pow(sin(radians((m.lat + s.y) / 2)), 2) * pow(sin(radians((m.lon - s.x) / 2)), 2)))), 1e-300) - 1) * pow(sin(radians((m.lat + s.y) / 2)), 2) * (1 - pow(sin(radians((m.lat - s.y) / 2)), 2)) / greatest(2 * ((1 - pow(sin(radians((m.lat - s.y) / 2)), 2)) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + pow(sin(radians((m.lat + s.y) / 2)), 2) * pow(sin(radians((m.lon - s.x) / 2)), 2)), 1e-300)
  - (3 * sqrt((pow(sin(radians((m.lat - s.y) / 2)), 2) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + (1 - pow(sin(radians((m.lat + s.y) / 2)), 2)) * pow(sin(radians((m.lon - s.x) / 2)), 2)) * ((1 - pow(sin(radians((m.lat - s.y) / 2)), 2)) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + pow(sin(radians((m.lat + s.y) / 2)), 2) * pow(sin(radians((m.lon - s.x) / 2)), 2))) / greatest(atan2(sqrt((pow(sin(radians((m.lat - s.y) / 2)), 2) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + (1 - pow(sin(radians((m.lat + s.y) / 2)), 2)) * pow(sin(radians((m.lon - s.x) / 2)), 2))), sqrt(((1 - pow(sin(radians((m.lat - s.y) / 2)), 2)) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + pow(sin(radians((m.lat + s.y) / 2)), 2) * pow(sin(radians((m.lon - s.x) / 2)), 2)))), 1e-300) + 1) * (1 - pow(sin(radians((m.lat + s.y) / 2)), 2)) * pow(sin(radians((m.lat - s.y) / 2)), 2) / greatest(2 * (pow(sin(radians((m.lat - s.y) / 2)), 2) * (1 - pow(sin(radians((m.lon - s.x) / 2)), 2)) + (1 - pow(sin(radians((m.lat + s.y) / 2)), 2)) * pow(sin(radians((m.lon - s.x) / 2)), 2)), 1e-300)))) END AS km FROM m LEFT JOIN police_stations s ON s.prec = m.precinct)
SELECT precinct, division, year, count(*) AS reports, count(CASE WHEN precinct <> area THEN 1 END) AS reassigned, count(CASE WHEN armed THEN 1 END) AS firearm, avg(km) AS avg_distance_km FROM d GROUP BY ALL
