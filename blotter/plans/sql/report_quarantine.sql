-- Every failed check of every raw row.
WITH c AS (SELECT source, dr_no,
  (CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) IS NULL AS bad_date_rptd,
  (CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END) IS NULL AS bad_date_occ,
  NOT coalesce(regexp_full_match(time_occ, '([01][0-9]|2[0-3])[0-5][0-9]'), false) AS bad_time_occ,
  NOT coalesce((CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END) BETWEEN 1 AND 21, false) AS unknown_area,
  lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) AS no_coordinates,
  vict_descent IS NOT NULL AND vict_descent NOT IN ('A','B','C','D','F','G','H','I','J','K','L','O','P','S','U','V','W','X','Z') AS bad_descent
  FROM (SELECT 'crime_reports' AS source, * FROM crime_reports UNION ALL BY NAME SELECT 'crime_reports_recent' AS source, * FROM crime_reports_recent))
SELECT source, dr_no, 'bad_date_rptd' AS reason FROM c WHERE bad_date_rptd
UNION ALL SELECT source, dr_no, 'bad_date_occ' FROM c WHERE bad_date_occ
UNION ALL SELECT source, dr_no, 'bad_time_occ' FROM c WHERE bad_time_occ
UNION ALL SELECT source, dr_no, 'unknown_area' FROM c WHERE unknown_area
UNION ALL SELECT source, dr_no, 'no_coordinates' FROM c WHERE no_coordinates
UNION ALL SELECT source, dr_no, 'bad_descent' FROM c WHERE bad_descent
