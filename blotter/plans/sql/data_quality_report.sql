-- Failing rows per extract and check beside the extract's row count.
WITH c AS (SELECT source, dr_no,
  (CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) IS NULL AS bad_date_rptd,
  (CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END) IS NULL AS bad_date_occ,
  NOT coalesce(regexp_full_match(time_occ, '([01][0-9]|2[0-3])[0-5][0-9]'), false) AS bad_time_occ,
  NOT coalesce((CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END) BETWEEN 1 AND 21, false) AS unknown_area,
  lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) AS no_coordinates,
  vict_descent IS NOT NULL AND vict_descent NOT IN ('A','B','C','D','F','G','H','I','J','K','L','O','P','S','U','V','W','X','Z') AS bad_descent
  FROM (SELECT 'crime_reports' AS source, * FROM crime_reports UNION ALL BY NAME SELECT 'crime_reports_recent' AS source, * FROM crime_reports_recent)),
t AS (SELECT source, count(*) AS total_rows,
        count(*) FILTER (WHERE bad_date_rptd) AS bad_date_rptd, count(*) FILTER (WHERE bad_date_occ) AS bad_date_occ,
        count(*) FILTER (WHERE bad_time_occ) AS bad_time_occ, count(*) FILTER (WHERE unknown_area) AS unknown_area,
        count(*) FILTER (WHERE no_coordinates) AS no_coordinates, count(*) FILTER (WHERE bad_descent) AS bad_descent
      FROM c GROUP BY source)
SELECT source, 'bad_date_rptd' AS "check", bad_date_rptd AS failing, total_rows FROM t
UNION ALL SELECT source, 'bad_date_occ', bad_date_occ, total_rows FROM t
UNION ALL SELECT source, 'bad_time_occ', bad_time_occ, total_rows FROM t
UNION ALL SELECT source, 'unknown_area', unknown_area, total_rows FROM t
UNION ALL SELECT source, 'no_coordinates', no_coordinates, total_rows FROM t
UNION ALL SELECT source, 'bad_descent', bad_descent, total_rows FROM t
