-- Income rows with unreadable text or conflicting incomes.
WITH p AS (SELECT zip_code, estimated_median_income,
         CASE WHEN regexp_full_match(zip_code, '[0-9]{5}') THEN CAST(zip_code AS INTEGER) END AS zipcode,
         CASE WHEN regexp_full_match(replace(replace(estimated_median_income, '$', ''), ',', ''), '-?[0-9]+') THEN CAST(replace(replace(estimated_median_income, '$', ''), ',', '') AS BIGINT) END AS median_income
  FROM income_by_zip),
c AS (SELECT zipcode FROM p WHERE zipcode IS NOT NULL AND median_income IS NOT NULL GROUP BY 1 HAVING count(DISTINCT median_income) >= 2)
SELECT zip_code, estimated_median_income, 'bad_zip' AS problem FROM p WHERE zipcode IS NULL
UNION ALL SELECT zip_code, estimated_median_income, 'bad_income' FROM p WHERE median_income IS NULL
UNION ALL SELECT zip_code, estimated_median_income, 'conflicting_income' FROM p WHERE zipcode IN (SELECT zipcode FROM c)
