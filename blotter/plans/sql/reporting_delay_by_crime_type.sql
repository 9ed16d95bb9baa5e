-- Filing delay per crime code: nearest-rank median and 90th percentile, share over 30 days.
WITH x AS (SELECT crm_cd, CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS o, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS r FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
d AS (SELECT crm_cd, CAST(date_diff('day', CAST(o AS DATE), CAST(r AS DATE)) AS INTEGER) AS delay FROM x WHERE o IS NOT NULL AND r IS NOT NULL),
o AS (SELECT crm_cd, delay, row_number() OVER (PARTITION BY crm_cd ORDER BY delay) AS k, count(*) OVER (PARTITION BY crm_cd) AS n FROM d)
SELECT crm_cd, max(n) AS reports,
       max(delay) FILTER (WHERE k = (n * 50 + 99) // 100) AS median_delay_days,
       max(delay) FILTER (WHERE k = (n * 90 + 99) // 100) AS p90_delay_days,
       count(*) FILTER (WHERE delay > 30) / max(n) AS share_over_30
FROM o GROUP BY crm_cd
