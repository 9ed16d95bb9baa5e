-- Pairs of modus-operandi codes in one report row, with lift over chance.
WITH r AS (SELECT row_number() OVER () AS rid, mocodes FROM (SELECT * FROM crime_reports UNION ALL BY NAME SELECT * FROM crime_reports_recent)),
c AS (SELECT DISTINCT rid, code FROM (SELECT rid, unnest(string_split_regex(mocodes, ' +')) AS code FROM r WHERE mocodes IS NOT NULL) WHERE code <> ''),
k AS (SELECT code, count(*) AS n FROM c GROUP BY code),
p AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS reports FROM c a JOIN c b ON a.rid = b.rid AND a.code < b.code GROUP BY ALL)
SELECT code_a, code_b, reports, reports * (SELECT count(*) FROM r) / (CAST(x.n AS DOUBLE) * y.n) AS lift FROM p JOIN k x ON x.code = code_a JOIN k y ON y.code = code_b
