-- Each report row with its responsible station.
WITH r AS (SELECT dr_no, CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area_int FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
s AS (SELECT prec AS precinct, division, y AS lat, x AS lon FROM police_stations)
SELECT dr_no, area_int AS area, precinct, division, s.lat AS station_lat, s.lon AS station_lon FROM r JOIN s ON r.area_int = s.precinct
