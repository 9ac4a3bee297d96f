-- Accidents per day of the week, Sunday first, true day names.
WITH s AS (SELECT try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts FROM accident_raw)
SELECT dayname(min(ts)) AS weekday, count(*) AS num_accidents
FROM s WHERE ts IS NOT NULL GROUP BY dayofweek(ts) ORDER BY dayofweek(ts)
