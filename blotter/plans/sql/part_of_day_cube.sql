-- Counts over every subset of area, year and part of day.
WITH x AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS d, CASE WHEN regexp_full_match(time_occ, '-?[0-9]+') THEN TRY_CAST(time_occ AS INTEGER) END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
y AS (SELECT area, CAST(year(d) AS INTEGER) AS year, CASE WHEN t >= 500 AND t < 1200 THEN 'Morning' WHEN t >= 1200 AND t < 1700 THEN 'Noon' WHEN t >= 1700 AND t < 2100 THEN 'Afternoon' WHEN (t >= 2100 AND t < 2400) OR (t >= 0 AND t < 500) THEN 'Night' ELSE 'NoPartOfDay' END AS part_of_day FROM x WHERE area IS NOT NULL AND d IS NOT NULL)
SELECT CASE WHEN grouping(area) = 1 AND grouping(year) = 1 AND grouping(part_of_day) = 1 THEN 'total'
            ELSE concat_ws('+', CASE WHEN grouping(area) = 0 THEN 'area' END,
                                CASE WHEN grouping(year) = 0 THEN 'year' END,
                                CASE WHEN grouping(part_of_day) = 0 THEN 'part_of_day' END) END AS grouping,
       area, year, part_of_day, count(*) AS incidents
FROM y GROUP BY CUBE (area, year, part_of_day)
