-- Bursts of revisions separated by more than seven days.
WITH v AS (SELECT DISTINCT ON (dr_no, published_at) * FROM report_updates ORDER BY dr_no, published_at),
g AS (SELECT dr_no, published_at, CASE WHEN lag(published_at) OVER w IS NULL OR published_at - lag(published_at) OVER w > INTERVAL 7 DAY THEN 1 ELSE 0 END AS s
      FROM v WINDOW w AS (PARTITION BY dr_no ORDER BY published_at)),
n AS (SELECT *, sum(s) OVER (PARTITION BY dr_no ORDER BY published_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT dr_no, min(published_at) AS session_start, max(published_at) AS session_end, count(*) AS versions FROM n GROUP BY dr_no, sid
