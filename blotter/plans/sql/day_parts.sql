-- Street reports by part of the day, busiest first.
WITH x AS (SELECT CASE WHEN regexp_full_match(time_occ, '-?[0-9]+') THEN TRY_CAST(time_occ AS INTEGER) END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE premis_desc = 'STREET')
SELECT CASE WHEN t >= 500 AND t < 1200 THEN 'Morning' WHEN t >= 1200 AND t < 1700 THEN 'Noon' WHEN t >= 1700 AND t < 2100 THEN 'Afternoon' WHEN (t >= 2100 AND t < 2400) OR (t >= 0 AND t < 500) THEN 'Night' ELSE 'NoPartOfDay' END AS part_of_day, count(*) AS incidents FROM x GROUP BY 1 ORDER BY incidents DESC, part_of_day
