-- Accidents per year and day of the week, Sunday first.
WITH s AS (SELECT try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts FROM accident_raw)
SELECT CAST(year(ts) AS INTEGER) AS year, dayname(min(ts)) AS weekday, count(*) AS num_accidents
FROM s WHERE ts IS NOT NULL GROUP BY year(ts), dayofweek(ts) ORDER BY year(ts), dayofweek(ts)
