-- Versions per UTC hour of publication.
WITH v AS (SELECT DISTINCT ON (dr_no, published_at) * FROM report_updates ORDER BY dr_no, published_at)
SELECT time_bucket(INTERVAL 1 HOUR, published_at) AS window_start, time_bucket(INTERVAL 1 HOUR, published_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS versions, count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS firearm
FROM v GROUP BY 1, 2
