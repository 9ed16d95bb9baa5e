-- Per station, firearm reports it answers for beside those it is nearest to.
WITH r AS (SELECT row_number() OVER () AS rid, dr_no, CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area_int, CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, lat, lon
           FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE weapon_used_cd BETWEEN 100 AND 199),
s AS (SELECT prec AS precinct, division, y AS lat, x AS lon FROM police_stations),
p AS (SELECT r.*, s.precinct, s.division, (2 * atan2(sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2))), sqrt(((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)))) * 6378.137 * (1 + (1 / 298.257223563) * (
  (3 * sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2)) * ((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2))) / greatest(atan2(sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2))), sqrt(((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)))), 1e-300) - 1) * pow(sin(radians((r.lat + s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) / greatest(2 * ((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)), 1e-300)
  - (3 * sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2)) * ((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2))) / greatest(atan2(sqrt((pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2))), sqrt(((1 - pow(sin(radians((r.lat - s.lat) / 2)), 2)) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + pow(sin(radians((r.lat + s.lat) / 2)), 2) * pow(sin(radians((r.lon - s.lon) / 2)), 2)))), 1e-300) + 1) * (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lat - s.lat) / 2)), 2) / greatest(2 * (pow(sin(radians((r.lat - s.lat) / 2)), 2) * (1 - pow(sin(radians((r.lon - s.lon) / 2)), 2)) + (1 - pow(sin(radians((r.lat + s.lat) / 2)), 2)) * pow(sin(radians((r.lon - s.lon) / 2)), 2)), 1e-300)))) AS distance_km FROM r, s WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL),
m AS (SELECT *, min(distance_km) OVER (PARTITION BY rid) AS best,
             row_number() OVER (PARTITION BY rid ORDER BY distance_km, precinct) AS pos FROM p),
n AS (SELECT * FROM m WHERE distance_km = best),
av AS (SELECT a.rid, a.dr_no, a.precinct AS assigned_precinct, a.division AS assigned_division, a.distance_km AS assigned_km,
              f.precinct AS nearest_precinct, f.distance_km AS nearest_km
       FROM p a JOIN m f ON a.rid = f.rid AND f.pos = 1 WHERE a.area_int = a.precinct)
,
a AS (SELECT assigned_precinct AS precinct, count(*) AS assigned FROM av GROUP BY 1),
nn AS (SELECT nearest_precinct AS precinct, count(*) AS nearest FROM av GROUP BY 1),
j AS (SELECT coalesce(a.precinct, nn.precinct) AS precinct, coalesce(assigned, 0) AS assigned, coalesce(nearest, 0) AS nearest FROM a FULL JOIN nn ON a.precinct = nn.precinct)
SELECT j.precinct, s.division, assigned, nearest, nearest - assigned AS difference FROM j LEFT JOIN police_stations s ON s.prec = j.precinct
