-- Street reports per area and part of the day, one column per part.
WITH x AS (SELECT CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, CASE WHEN regexp_full_match(time_occ, '-?[0-9]+') THEN TRY_CAST(time_occ AS INTEGER) END AS t FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE premis_desc = 'STREET'),
y AS (SELECT area, CASE WHEN t >= 500 AND t < 1200 THEN 'Morning' WHEN t >= 1200 AND t < 1700 THEN 'Noon' WHEN t >= 1700 AND t < 2100 THEN 'Afternoon' WHEN (t >= 2100 AND t < 2400) OR (t >= 0 AND t < 500) THEN 'Night' ELSE 'NoPartOfDay' END AS p FROM x WHERE area IS NOT NULL)
SELECT area,
       count(*) FILTER (WHERE p = 'Morning') AS morning,
       count(*) FILTER (WHERE p = 'Noon') AS noon,
       count(*) FILTER (WHERE p = 'Afternoon') AS afternoon,
       count(*) FILTER (WHERE p = 'Night') AS night,
       count(*) FILTER (WHERE p = 'NoPartOfDay') AS no_part_of_day,
       count(*) AS total
FROM y GROUP BY area
