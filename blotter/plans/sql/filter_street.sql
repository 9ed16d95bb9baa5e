-- Reports whose premise is exactly STREET.
SELECT dr_no, premis_desc, time_occ FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE premis_desc = 'STREET'
