-- Reports in both extracts and whether all their copies agree.
WITH x AS (SELECT 'crime_reports' AS source, * FROM crime_reports UNION ALL BY NAME SELECT 'crime_reports_recent' AS source, * FROM crime_reports_recent),
v AS (SELECT dr_no, count(*) AS versions FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon FROM x) GROUP BY dr_no),
c AS (SELECT dr_no, count(*) FILTER (WHERE source = 'crime_reports') AS in_main, count(*) FILTER (WHERE source = 'crime_reports_recent') AS in_recent FROM x GROUP BY dr_no)
SELECT c.dr_no, in_main, in_recent, versions = 1 AS identical FROM c JOIN v USING (dr_no) WHERE in_main > 0 AND in_recent > 0
