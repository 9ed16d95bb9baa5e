-- Reports without a feed version unchanged; each versioned report as its latest version.
WITH v AS (SELECT DISTINCT ON (dr_no, published_at) * FROM report_updates ORDER BY dr_no, published_at),
latest AS (SELECT DISTINCT ON (dr_no) * FROM v ORDER BY dr_no, published_at DESC)
SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE dr_no NOT IN (SELECT dr_no FROM latest)
UNION ALL SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon FROM latest
