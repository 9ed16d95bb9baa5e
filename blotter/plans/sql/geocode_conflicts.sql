-- Coordinates mapped to more than one five-digit ZIP.
WITH g AS (SELECT lat, lon, CASE WHEN regexp_full_match(zipcode, '[0-9]{5}') THEN CAST(zipcode AS INTEGER) END AS z FROM geocode)
SELECT lat, lon, count(DISTINCT z) AS zips, min(z) AS smallest_zip, max(z) AS largest_zip, count(*) AS listings
FROM g GROUP BY lat, lon HAVING count(DISTINCT z) >= 2
