-- Reports per hour of occurrence, all and on the street.
WITH x AS (SELECT CASE WHEN regexp_full_match(time_occ, '-?[0-9]+') THEN TRY_CAST(time_occ AS INTEGER) END AS t, premis_desc FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent))
SELECT CASE WHEN t BETWEEN 0 AND 2359 THEN CAST(floor(t / 100) AS INTEGER) END AS hour,
       count(*) AS incidents, count(*) FILTER (WHERE premis_desc = 'STREET') AS street
FROM x GROUP BY 1
