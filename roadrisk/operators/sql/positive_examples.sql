-- Each accident with its station's first stored observation in the accident's hour, label 1.
WITH a AS (SELECT *, date_trunc('hour', try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S')) AS start_hour
           FROM accident_raw WHERE airport_code IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL),
w AS (SELECT airport_code, req_day, try_strptime(obs_time, '%Y-%m-%d %H:%M:%S') AS obs_time, temperature, dew_point, humidity,
         wind, wind_speed, wind_gust, pressure, precip_rate, condition FROM weather_obs),
f AS (SELECT *, date_trunc('hour', obs_time) AS h,
             row_number() OVER (PARTITION BY airport_code, date_trunc('hour', obs_time)
                                ORDER BY obs_time, temperature NULLS LAST, humidity NULLS LAST, condition NULLS LAST) AS rn
      FROM w WHERE obs_time IS NOT NULL)
SELECT a.id, a.airport_code, a.start_lat, a.start_lng, a.start_hour, f.req_day, f.obs_time, f.temperature, f.dew_point,
       f.humidity, f.wind, f.wind_speed, f.wind_gust, f.pressure, f.precip_rate, f.condition, a.amenity, a.bump,
       a.crossing, a.give_way, a.junction, a.no_exit, a.railway, a.roundabout, a.station, a.stop, a.traffic_calming,
       a.traffic_signal, a.turning_loop, 1 AS label
FROM a JOIN f ON a.airport_code = f.airport_code AND a.start_hour = f.h AND f.rn = 1
