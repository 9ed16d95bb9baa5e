-- One row per report number with copies, versions and the first version's status.
WITH x AS (SELECT * FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
v AS (SELECT dr_no, count(*) AS versions FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon FROM x) GROUP BY dr_no),
f AS (SELECT dr_no, status, count(*) OVER (PARTITION BY dr_no) AS copies,
             row_number() OVER (PARTITION BY dr_no ORDER BY dr_no NULLS FIRST, date_rptd NULLS FIRST, date_occ NULLS FIRST, time_occ NULLS FIRST, area NULLS FIRST, area_name NULLS FIRST, rpt_dist_no NULLS FIRST, part_1_2 NULLS FIRST, crm_cd NULLS FIRST, crm_cd_desc NULLS FIRST, mocodes NULLS FIRST, vict_age NULLS FIRST, vict_sex NULLS FIRST, vict_descent NULLS FIRST, premis_cd NULLS FIRST, premis_desc NULLS FIRST, weapon_used_cd NULLS FIRST, weapon_desc NULLS FIRST, status NULLS FIRST, status_desc NULLS FIRST, crm_cd_1 NULLS FIRST, crm_cd_2 NULLS FIRST, crm_cd_3 NULLS FIRST, crm_cd_4 NULLS FIRST, location NULLS FIRST, cross_street NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS k FROM x)
SELECT f.dr_no, copies, versions, versions > 1 AS conflicting, status FROM f JOIN v USING (dr_no) WHERE k = 1
