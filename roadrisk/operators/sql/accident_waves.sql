-- Starts at one station at most 30 minutes after the one before belong to one wave; waves of three distinct ids or more.
WITH s AS (
  SELECT airport_code, id, severity, weather_condition AS c,
         try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts
  FROM accident_raw WHERE airport_code IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS opens
  FROM s WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY airport_code ORDER BY ts)),
waves AS (SELECT *, sum(opens) OVER (PARTITION BY airport_code ORDER BY ts ROWS UNBOUNDED PRECEDING) AS wave FROM marked),
named AS (
  SELECT airport_code, wave, c, count(DISTINCT id) AS n FROM waves WHERE trim(c) <> '' GROUP BY ALL),
usual AS (SELECT airport_code, wave, arg_min(c, (-n, c)) AS condition FROM named GROUP BY ALL)
SELECT w.airport_code, min(ts) AS wave_start, max(ts) AS wave_end, count(DISTINCT id) AS num_accidents,
       max(severity) AS max_severity, any_value(u.condition) AS condition
FROM waves w LEFT JOIN usual u ON u.airport_code = w.airport_code AND u.wave = w.wave
GROUP BY w.airport_code, w.wave HAVING count(DISTINCT id) >= 3
