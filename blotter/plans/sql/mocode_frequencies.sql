-- Reports carrying each modus-operandi code.
WITH r AS (SELECT row_number() OVER () AS rid, mocodes FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
c AS (SELECT DISTINCT rid, unnest(string_split_regex(mocodes, ' +')) AS code FROM r WHERE mocodes IS NOT NULL)
SELECT code, count(*) AS reports, count(*) / (SELECT count(*) FROM r) AS share FROM c WHERE code <> '' GROUP BY code
