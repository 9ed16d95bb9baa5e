-- Every week of every area and offence is written out, so the 52 weeks before it are the 52 rows before it.
WITH days AS (SELECT dr_no, TRY_CAST(area AS INTEGER) AS area, crm_cd AS crime_code,
                     CAST(date_trunc('week', try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS week_start
              FROM (SELECT * FROM crime_reports UNION ALL SELECT * FROM crime_reports_recent)
              WHERE regexp_full_match(date_rptd, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M') AND regexp_full_match(area, '\d+')),
kept AS (SELECT * FROM days WHERE week_start IS NOT NULL AND area IS NOT NULL),
weeks AS (SELECT CAST(w AS DATE) AS week_start FROM (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS w FROM kept)),
counts AS (SELECT area, crime_code, week_start, count(DISTINCT dr_no) AS reports FROM kept GROUP BY ALL),
every AS (SELECT g.area, g.crime_code, w.week_start, coalesce(c.reports, 0) AS reports
          FROM (SELECT DISTINCT area, crime_code FROM kept) g CROSS JOIN weeks w
          LEFT JOIN counts c ON c.area = g.area AND c.crime_code IS NOT DISTINCT FROM g.crime_code AND c.week_start = w.week_start),
compared AS (SELECT *, avg(reports) OVER year AS expected, stddev_pop(reports) OVER year AS spread, count(*) OVER year AS weeks
             FROM every WINDOW year AS (PARTITION BY area, crime_code ORDER BY week_start ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING))
SELECT area, crime_code, week_start, reports, expected, spread FROM compared
WHERE weeks = 52 AND reports >= 3 AND reports > expected + 3 * spread + 1e-9
