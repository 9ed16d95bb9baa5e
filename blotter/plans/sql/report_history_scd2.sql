-- One history row per version with its validity interval.
WITH v AS (SELECT DISTINCT ON (dr_no, published_at) * FROM report_updates ORDER BY dr_no, published_at),
h AS (SELECT dr_no, status, area, published_at AS valid_from, lead(published_at) OVER (PARTITION BY dr_no ORDER BY published_at) AS valid_to FROM v)
SELECT dr_no, status, area, valid_from, valid_to, valid_to IS NULL AS is_current FROM h
