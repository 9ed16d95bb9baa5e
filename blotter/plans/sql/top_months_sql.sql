-- At most three months a year: numbered by count descending, ties by month.
WITH dated AS (SELECT CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
counts AS (SELECT year(t) AS year, month(t) AS month, count(*) AS incidents FROM dated WHERE t IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY incidents DESC, month) AS rank FROM counts)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, incidents, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 3 ORDER BY year, incidents DESC, month
