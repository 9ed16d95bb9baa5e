-- Addresses with reports in at least twelve distinct months.
WITH x AS (SELECT trim(regexp_replace(location, ' +', ' ', 'g')) AS location, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent))
SELECT location, count(*) AS reports, count(DISTINCT (year(t), month(t))) AS active_months
FROM x WHERE t IS NOT NULL GROUP BY location HAVING count(DISTINCT (year(t), month(t))) >= 12
