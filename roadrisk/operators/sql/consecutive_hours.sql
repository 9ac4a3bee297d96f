-- Site-hours ending a run of three consecutive hourly usable examples at one site.
WITH u AS (
  SELECT start_lat, start_lng, label, try_strptime(start_hour2, '%Y-%m-%d %H:%M:%S') AS hour
  FROM site_examples
  WHERE time IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND condition IS NOT NULL
    AND amenity IS NOT NULL AND bump IS NOT NULL AND crossing IS NOT NULL AND give_way IS NOT NULL
    AND junction IS NOT NULL AND no_exit IS NOT NULL AND railway IS NOT NULL AND roundabout IS NOT NULL
    AND station IS NOT NULL AND stop IS NOT NULL AND traffic_calming IS NOT NULL AND traffic_signal IS NOT NULL
    AND turning_loop IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND label IS NOT NULL
    AND abs(temperature + 1000) > 0.01 AND abs(temperature - 1000) > 0.01
    AND abs(humidity + 1000) > 0.01 AND abs(humidity - 1000) > 0.01
    AND coalesce(try_strptime(time, '%Y-%m-%d %H:%M:%S'), try_strptime(time, '%m/%d/%Y %H:%M')) IS NOT NULL),
l AS (
  SELECT *, lag(hour, 1) OVER w AS h1, lag(hour, 2) OVER w AS h2 FROM u WHERE hour IS NOT NULL
  WINDOW w AS (PARTITION BY start_lat, start_lng ORDER BY hour, label))
SELECT start_lat, start_lng, hour AS end_hour, label FROM l
WHERE h1 = hour - INTERVAL 1 HOUR AND h2 = hour - INTERVAL 2 HOUR
