-- Addresses holding at least one percent of all reports.
WITH x AS (SELECT trim(regexp_replace(location, ' +', ' ', 'g')) AS location FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent))
SELECT location, CAST(count(*) AS DOUBLE) AS reports_estimate FROM x GROUP BY location
HAVING count(*) >= 0.01 * (SELECT count(*) FROM x)
