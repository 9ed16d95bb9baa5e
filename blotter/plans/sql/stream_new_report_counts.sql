-- Reports only in the feed, by month of first publication.
WITH v AS (SELECT DISTINCT ON (dr_no, published_at) * FROM report_updates ORDER BY dr_no, published_at),
n AS (SELECT dr_no, min(published_at) AS first_published, arg_min(weapon_used_cd, published_at) AS w FROM v
      WHERE dr_no NOT IN (SELECT dr_no FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)) GROUP BY dr_no)
SELECT CAST(year(first_published) AS INTEGER) AS year, CAST(month(first_published) AS INTEGER) AS month,
       count(*) AS new_reports, count(*) FILTER (WHERE w BETWEEN 100 AND 199) AS firearm
FROM n GROUP BY 1, 2
