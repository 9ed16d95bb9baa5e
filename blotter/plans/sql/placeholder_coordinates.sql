-- Reports with placeholder or missing coordinates per area and year.
WITH x AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, lat, lon FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent))
SELECT area, year, count(*) AS reports, count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_point,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS missing
FROM x GROUP BY 1, 2 HAVING count(*) FILTER (WHERE lat = 0 AND lon = 0) + count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) > 0
