-- Share of reports ending in an arrest, per area and year.
WITH x AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, status FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent))
SELECT area, year, count(*) AS reports, count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrests,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) / count(*) AS arrest_rate
FROM x WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
