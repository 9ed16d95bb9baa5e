-- Report rows with a firearm weapon code.
SELECT dr_no, weapon_used_cd FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE weapon_used_cd BETWEEN 100 AND 199
