-- The five most frequent crime codes of each report year.
WITH x AS (SELECT CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, crm_cd, crm_cd_desc FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
c AS (SELECT year, crm_cd, min(crm_cd_desc) AS crime, count(*) AS incidents FROM x WHERE year IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY incidents DESC, crm_cd) AS rank FROM c)
SELECT year, crm_cd, crime, incidents, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 5
