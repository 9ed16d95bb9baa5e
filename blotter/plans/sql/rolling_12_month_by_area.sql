-- Per area, each month's count and the total of the twelve calendar months ending with it.
WITH dated AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
counts AS (SELECT area, year(t) AS year, month(t) AS month, year(t) * 12 + month(t) - 1 AS m, count(*) AS incidents
           FROM dated WHERE t IS NOT NULL AND area IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT area, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, incidents,
       CAST(sum(incidents) OVER (PARTITION BY area ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_12
FROM counts
