-- Versions and new reports per UTC day and area.
WITH v AS (SELECT DISTINCT ON (dr_no, published_at) * FROM report_updates ORDER BY dr_no, published_at),
k AS (SELECT DISTINCT dr_no FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent))
SELECT CAST(published_at AS DATE) AS day, CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area,
       count(*) AS versions, count(DISTINCT dr_no) FILTER (WHERE dr_no NOT IN (SELECT dr_no FROM k)) AS new_reports
FROM v GROUP BY 1, 2
