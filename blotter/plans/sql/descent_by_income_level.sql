-- Descent histograms of every income level.
WITH parsed AS (SELECT CASE WHEN regexp_full_match(zip_code, '[0-9]{5}') THEN CAST(zip_code AS INTEGER) END AS zipcode, community,
         CASE WHEN regexp_full_match(replace(replace(estimated_median_income, '$', ''), ',', ''), '-?[0-9]+') THEN CAST(replace(replace(estimated_median_income, '$', ''), ',', '') AS BIGINT) END AS median_income
  FROM income_by_zip),
per_zip AS (SELECT zipcode, min(median_income) AS median_income FROM parsed WHERE zipcode IS NOT NULL AND median_income IS NOT NULL GROUP BY zipcode),
geo AS (SELECT lat, lon, CASE WHEN regexp_full_match(zipcode, '[0-9]{5}') THEN CAST(zipcode AS INTEGER) END AS zipcode FROM geocode),
located AS (SELECT g.lat, g.lon, g.zipcode, p.median_income FROM geo g JOIN per_zip p ON g.zipcode = p.zipcode),
q AS (SELECT l.median_income, l.zipcode, r.vict_descent AS d FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) r JOIN located l ON r.lat = l.lat AND r.lon = l.lon
      WHERE r.vict_descent IS NOT NULL AND r.vict_descent <> ''),
h AS (SELECT median_income, CASE d WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian' ELSE d END AS descent, count(*) AS victims FROM q GROUP BY 1, 2),
lv AS (SELECT median_income, dense_rank() OVER (ORDER BY median_income) AS income_rank FROM (SELECT DISTINCT median_income FROM h))
SELECT CAST(income_rank AS INTEGER) AS income_rank, h.median_income, descent, victims FROM h JOIN lv USING (median_income)
