-- Rows read, rows with every kept field present, and those also with a valid start time.
WITH f AS (
  SELECT (severity IS NOT NULL AND start_time IS NOT NULL AND start_lat IS NOT NULL AND NOT isnan(start_lat)
          AND start_lng IS NOT NULL AND NOT isnan(start_lng) AND street IS NOT NULL AND city IS NOT NULL
          AND county IS NOT NULL AND state IS NOT NULL AND zipcode IS NOT NULL
          AND temperature_f IS NOT NULL AND NOT isnan(temperature_f)
          AND wind_chill_f IS NOT NULL AND NOT isnan(wind_chill_f)
          AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct)
          AND pressure_in IS NOT NULL AND NOT isnan(pressure_in)
          AND visibility_mi IS NOT NULL AND NOT isnan(visibility_mi) AND wind_direction IS NOT NULL
          AND wind_speed_mph IS NOT NULL AND NOT isnan(wind_speed_mph)
          AND precipitation_in IS NOT NULL AND NOT isnan(precipitation_in)
          AND weather_condition IS NOT NULL AND amenity IS NOT NULL AND bump IS NOT NULL
          AND crossing IS NOT NULL AND give_way IS NOT NULL AND junction IS NOT NULL
          AND no_exit IS NOT NULL AND railway IS NOT NULL AND roundabout IS NOT NULL
          AND station IS NOT NULL AND stop IS NOT NULL AND traffic_calming IS NOT NULL
          AND traffic_signal IS NOT NULL AND turning_loop IS NOT NULL AND sunrise_sunset IS NOT NULL) AS ok,
         try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts
  FROM accident_raw)
SELECT count(*) AS rows_in, count(*) FILTER (WHERE ok) AS rows_complete,
       count(*) FILTER (WHERE ok AND ts IS NOT NULL) AS rows_out
FROM f
