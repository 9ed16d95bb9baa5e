-- Distinct reports per area and crime code: the last 28 days and the year to date, against the periods before.
WITH r AS (SELECT dr_no, CASE WHEN regexp_full_match(area, '[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area, crm_cd AS crime_code, CAST(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS DATE) AS day FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
c AS (SELECT area, crime_code, count(DISTINCT CASE WHEN day BETWEEN DATE '2024-06-03' AND DATE '2024-06-30' THEN dr_no END) AS last_28,
  count(DISTINCT CASE WHEN day BETWEEN DATE '2024-05-06' AND DATE '2024-06-02' THEN dr_no END) AS previous_28,
  count(DISTINCT CASE WHEN day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' THEN dr_no END) AS year_to_date,
  count(DISTINCT CASE WHEN day BETWEEN DATE '2023-01-01' AND DATE '2023-06-30' THEN dr_no END) AS last_year_to_date FROM r GROUP BY area, crime_code)
SELECT *, CASE WHEN last_year_to_date > 0 THEN 100.0 * (year_to_date - last_year_to_date) / last_year_to_date END AS change_pct FROM c
WHERE last_28 + previous_28 + year_to_date + last_year_to_date > 0
