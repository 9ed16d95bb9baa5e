-- The three most common premises per area, ties kept.
WITH x AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, premis_desc AS premise FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
c AS (SELECT area, premise, count(*) AS incidents FROM x WHERE area IS NOT NULL AND premise IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, dense_rank() OVER (PARTITION BY area ORDER BY incidents DESC) AS rank FROM c)
SELECT area, premise, incidents, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 3
