-- Counts per area and year with area subtotals and a grand total.
WITH x AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
y AS (SELECT * FROM x WHERE area IS NOT NULL AND year IS NOT NULL)
SELECT 'area_year' AS level, area, year, count(*) AS incidents FROM y GROUP BY area, year
UNION ALL SELECT 'area', area, NULL, count(*) FROM y GROUP BY area
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM y
