-- For each area and year, the three busiest months, ties kept.
WITH dated AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
counts AS (SELECT area, year(t) AS year, month(t) AS month, count(*) AS incidents FROM dated WHERE t IS NOT NULL AND area IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY area, year ORDER BY incidents DESC) AS rank FROM counts)
SELECT area, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, incidents, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 3
