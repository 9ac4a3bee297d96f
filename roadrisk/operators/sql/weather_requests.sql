-- Distinct station-days needed, the day from the first valid date-time of weather_timestamp.
WITH t AS (SELECT airport_code, try_strptime(regexp_extract(weather_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts FROM accident_raw)
SELECT DISTINCT airport_code, strftime(CAST(ts AS DATE), '%Y%m%d') AS req_day
FROM t WHERE airport_code IS NOT NULL AND ts IS NOT NULL
