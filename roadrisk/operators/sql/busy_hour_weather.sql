-- Stored observations in station-hours that had an accident, identical rows once.
WITH a AS (SELECT DISTINCT airport_code, date_trunc('hour', try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S')) AS h
           FROM accident_raw WHERE airport_code IS NOT NULL),
w AS (SELECT airport_code, req_day, try_strptime(obs_time, '%Y-%m-%d %H:%M:%S') AS obs_time, temperature, dew_point, humidity,
         wind, wind_speed, wind_gust, pressure, precip_rate, condition FROM weather_obs)
SELECT DISTINCT w.* FROM w SEMI JOIN a ON w.airport_code = a.airport_code AND date_trunc('hour', w.obs_time) = a.h
