-- Share of firearm reports per premise and report year.
WITH x AS (SELECT premis_desc AS premise, CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, weapon_used_cd FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent))
SELECT premise, year, count(*) AS reports, count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS firearm,
       count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) / count(*) AS firearm_share
FROM x WHERE premise IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
