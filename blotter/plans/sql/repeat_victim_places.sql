-- Addresses where the same victim profile recurs on different days.
WITH r AS (SELECT trim(regexp_replace(location, ' +', ' ', 'g'), ' ') AS location, CAST(vict_age // 10 * 10 AS INTEGER) AS age_from, vict_sex AS sex,
  CASE vict_descent WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'Z' THEN 'Asian Indian' END AS descent, dr_no, CAST(CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS DATE) AS day
  FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent) WHERE vict_age BETWEEN 1 AND 120 AND vict_sex IN ('M', 'F'))
SELECT location, age_from, sex, descent, count(DISTINCT dr_no) AS reports, count(DISTINCT day) AS days FROM r
WHERE descent IS NOT NULL AND day IS NOT NULL GROUP BY ALL HAVING count(DISTINCT dr_no) >= 2 AND count(DISTINCT day) >= 2
