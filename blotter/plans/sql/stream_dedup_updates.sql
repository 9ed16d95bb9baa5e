-- Each distinct feed version once.
WITH v AS (SELECT DISTINCT ON (dr_no, published_at) * FROM report_updates ORDER BY dr_no, published_at)
SELECT dr_no, published_at, area, status FROM v
