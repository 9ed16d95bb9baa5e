-- Running total of reports through each month within its year.
WITH dated AS (SELECT CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
counts AS (SELECT year(t) AS year, month(t) AS month, count(*) AS incidents FROM dated WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, incidents,
       CAST(sum(incidents) OVER (PARTITION BY year ORDER BY month) AS BIGINT) AS year_to_date,
       sum(incidents) OVER (PARTITION BY year ORDER BY month) / sum(incidents) OVER (PARTITION BY year) AS share_of_year
FROM counts
