-- Reports with a present, non-empty descent.
SELECT dr_no, vict_descent FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE vict_descent IS NOT NULL AND vict_descent <> ''
