-- Days from occurrence to report, by year of occurrence.
WITH x AS (SELECT CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS o, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS r FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
y AS (SELECT CAST(year(o) AS INTEGER) AS year, CAST(date_diff('day', CAST(o AS DATE), CAST(r AS DATE)) AS INTEGER) AS delay FROM x WHERE o IS NOT NULL AND r IS NOT NULL)
SELECT year, count(*) AS reports, count(*) FILTER (WHERE delay = 0) AS same_day, count(*) FILTER (WHERE delay > 30) AS over_30,
       count(*) FILTER (WHERE delay < 0) AS negative, avg(delay) AS mean_delay_days, max(delay) AS max_delay_days
FROM y GROUP BY year
