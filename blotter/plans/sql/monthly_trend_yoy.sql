-- Each month's count beside the same month a year earlier and the change.
WITH dated AS (SELECT CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
counts AS (SELECT year(t) AS year, month(t) AS month, year(t) * 12 + month(t) - 1 AS m, count(*) AS incidents
           FROM dated WHERE t IS NOT NULL GROUP BY 1, 2, 3),
firstm AS (SELECT min(m) AS f FROM counts),
joined AS (
  SELECT c.year, c.month, c.incidents,
         CASE WHEN c.m - 12 < (SELECT f FROM firstm) THEN NULL ELSE coalesce(p.incidents, 0) END AS prev_year_incidents
  FROM counts c LEFT JOIN counts p ON p.m = c.m - 12)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, incidents,
       CAST(prev_year_incidents AS BIGINT) AS prev_year_incidents,
       CAST(incidents - prev_year_incidents AS BIGINT) AS change
FROM joined
