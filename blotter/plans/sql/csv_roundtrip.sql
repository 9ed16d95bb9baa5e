-- The typed reports table, as read back from CSV.
SELECT dr_no AS incident_id, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS reported_at, CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
       CASE WHEN regexp_full_match(time_occ, '[0-9]+') THEN TRY_CAST(time_occ AS INTEGER) END AS time_occ, CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area,
       vict_age AS victim_age, vict_descent AS descent, premis_desc AS premise, weapon_used_cd AS weapon_code, crm_cd AS crime_code,
       status, location, lat, lon FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)
