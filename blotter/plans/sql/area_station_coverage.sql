-- Reports per raw area value and whether a station answers for it.
WITH a AS (SELECT area, count(*) AS reports FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) GROUP BY area)
SELECT a.area, CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area_int, reports, s.prec IS NOT NULL AS has_station, s.division
FROM a LEFT JOIN police_stations s ON s.prec = (CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END)
