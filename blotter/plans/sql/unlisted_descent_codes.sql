-- Descent values outside the known codes.
SELECT vict_descent AS code, count(*) AS rows FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)
WHERE vict_descent IS NOT NULL AND vict_descent NOT IN ('A','B','C','D','F','G','H','I','J','K','L','O','P','S','U','V','W','X','Z')
GROUP BY 1
