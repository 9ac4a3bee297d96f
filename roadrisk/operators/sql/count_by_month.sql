-- Accidents per calendar month, named, January first.
WITH s AS (SELECT try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts FROM accident_raw)
SELECT monthname(min(ts)) AS month, count(*) AS num_accidents
FROM s WHERE ts IS NOT NULL GROUP BY month(ts) ORDER BY month(ts)
