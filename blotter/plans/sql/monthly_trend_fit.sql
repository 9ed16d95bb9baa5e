-- Least-squares line through each area's monthly counts, empty months as zero.
WITH x AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
c AS (SELECT area, (year(t) - 2010) * 12 + month(t) - 1 AS m, count(*) AS y FROM x WHERE area IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2),
s AS (SELECT area, min(m) AS lo, max(m) AS hi FROM c GROUP BY area),
g AS (SELECT s.area, g.m FROM s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi)) AS m) g),
f AS (SELECT g.area, g.m AS x, coalesce(c.y, 0) AS y FROM g LEFT JOIN c ON c.area = g.area AND c.m = g.m)
SELECT area, CAST(count(*) AS INTEGER) AS months,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM f GROUP BY area
