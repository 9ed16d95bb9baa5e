-- Per report: versions, first and last publication, current status.
WITH v AS (SELECT DISTINCT ON (dr_no, published_at) * FROM report_updates ORDER BY dr_no, published_at)
SELECT dr_no, count(*) AS versions, min(published_at) AS first_published, max(published_at) AS last_published,
       arg_max(status, published_at) AS status
FROM v GROUP BY dr_no
