-- Case counts per area and status with each report's latest correction in place.
WITH f AS (SELECT * FROM report_updates QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY published_at DESC) = 1),
r AS (SELECT dr_no, area, status, weapon_used_cd FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)
  WHERE dr_no NOT IN (SELECT dr_no FROM f) UNION ALL SELECT dr_no, area, status, weapon_used_cd FROM f)
SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, status, count(*) AS reports,
  count(CASE WHEN weapon_used_cd BETWEEN 100 AND 199 THEN 1 END) AS firearm FROM r GROUP BY ALL
