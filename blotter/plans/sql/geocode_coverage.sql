-- Share of reports per year whose coordinate resolves to a five-digit ZIP.
WITH g AS (SELECT DISTINCT lat, lon FROM geocode WHERE regexp_full_match(zipcode, '[0-9]{5}')),
x AS (SELECT CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year,
             r.lat, r.lon, g.lat IS NOT NULL AS resolved
      FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) r LEFT JOIN g ON r.lat = g.lat AND r.lon = g.lon)
SELECT year, count(*) AS reports,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS with_coords,
       count(*) FILTER (WHERE resolved) AS resolved,
       count(*) FILTER (WHERE resolved) / count(*) AS share
FROM x GROUP BY year
