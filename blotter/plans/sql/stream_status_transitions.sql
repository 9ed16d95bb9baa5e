-- Status changes between consecutive versions of each report.
WITH v AS (SELECT DISTINCT ON (dr_no, published_at) * FROM report_updates ORDER BY dr_no, published_at),
p AS (SELECT lag(coalesce(status, 'null')) OVER (PARTITION BY dr_no ORDER BY published_at) AS from_status, coalesce(status, 'null') AS to_status FROM v)
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2
