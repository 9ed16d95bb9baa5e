-- Row count and the typed key columns' type names.
SELECT 'count' AS name, CAST(count(*) AS VARCHAR) AS value FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)
UNION ALL SELECT * FROM (VALUES ('date_rptd', 'timestamp_ntz'), ('date_occ', 'timestamp_ntz'), ('vict_age', 'int'), ('lat', 'double'), ('lon', 'double'))
