-- Premise texts differing from another only in case or surrounding blanks.
WITH p AS (SELECT premis_desc AS premise, upper(trim(premis_desc)) AS normal, count(*) AS rows FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE premis_desc IS NOT NULL GROUP BY 1, 2)
SELECT premise, normal, rows FROM p WHERE normal IN (SELECT normal FROM p GROUP BY normal HAVING count(*) >= 2)
