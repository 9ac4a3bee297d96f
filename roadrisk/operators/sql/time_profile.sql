-- All seven time reports in one long table.
WITH s AS (SELECT try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts FROM accident_raw),
p AS (SELECT CAST(year(ts) AS INTEGER) AS y, month(ts) AS m, dayofweek(ts) AS d, CAST(hour(ts) AS INTEGER) AS h, ts
      FROM s WHERE ts IS NOT NULL)
SELECT 'year' AS grouping, y AS year, CAST(NULL AS VARCHAR) AS month, CAST(NULL AS VARCHAR) AS weekday, CAST(NULL AS INTEGER) AS hour, count(*) AS num_accidents FROM p GROUP BY y
UNION ALL SELECT 'month', NULL, monthname(min(ts)), NULL, NULL, count(*) FROM p GROUP BY m
UNION ALL SELECT 'weekday', NULL, NULL, dayname(min(ts)), NULL, count(*) FROM p GROUP BY d
UNION ALL SELECT 'hour', NULL, NULL, NULL, h, count(*) FROM p GROUP BY h
UNION ALL SELECT 'year_month', y, monthname(min(ts)), NULL, NULL, count(*) FROM p GROUP BY y, m
UNION ALL SELECT 'year_weekday', y, NULL, dayname(min(ts)), NULL, count(*) FROM p GROUP BY y, d
UNION ALL SELECT 'year_hour', y, NULL, NULL, h, count(*) FROM p GROUP BY y, h
