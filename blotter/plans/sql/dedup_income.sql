-- The lowest income per ZIP.
WITH parsed AS (SELECT CASE WHEN regexp_full_match(zip_code, '[0-9]{5}') THEN CAST(zip_code AS INTEGER) END AS zipcode, community,
         CASE WHEN regexp_full_match(replace(replace(estimated_median_income, '$', ''), ',', ''), '-?[0-9]+') THEN CAST(replace(replace(estimated_median_income, '$', ''), ',', '') AS BIGINT) END AS median_income
  FROM income_by_zip),
per_zip AS (SELECT zipcode, min(median_income) AS median_income FROM parsed WHERE zipcode IS NOT NULL AND median_income IS NOT NULL GROUP BY zipcode),
geo AS (SELECT lat, lon, CASE WHEN regexp_full_match(zipcode, '[0-9]{5}') THEN CAST(zipcode AS INTEGER) END AS zipcode FROM geocode),
located AS (SELECT g.lat, g.lon, g.zipcode, p.median_income FROM geo g JOIN per_zip p ON g.zipcode = p.zipcode)
SELECT zipcode, median_income FROM per_zip
