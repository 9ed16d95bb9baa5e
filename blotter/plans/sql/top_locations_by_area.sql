-- The five addresses with the most reports per area.
WITH x AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, trim(regexp_replace(location, ' +', ' ', 'g')) AS location FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
c AS (SELECT area, location, count(*) AS incidents FROM x WHERE area IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY incidents DESC, location COLLATE C) AS rank FROM c)
SELECT area, location, incidents, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 5
