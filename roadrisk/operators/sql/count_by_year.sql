-- Accidents per year of the first valid start date-time.
WITH s AS (SELECT try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts FROM accident_raw)
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS num_accidents
FROM s WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
