-- Cells halved in latitude and longitude until they hold at most 100 accidents, or to level 20.
WITH p AS (
  SELECT start_lat AS lat, start_lng AS lng FROM accident_raw
  WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180),
cells AS (
  SELECT CAST(level AS INTEGER) AS level,
         least(floor((lat + 90) * pow(2, level) / 180), pow(2, level) - 1) AS r,
         least(floor((lng + 180) * pow(2, level) / 360), pow(2, level) - 1) AS c, count(*) AS n
  FROM p, range(0, 21) levels(level) GROUP BY ALL)
SELECT x.level, -90 + x.r * 180 / pow(2, x.level) AS south, -180 + x.c * 360 / pow(2, x.level) AS west,
       -90 + (x.r + 1) * 180 / pow(2, x.level) AS north, -180 + (x.c + 1) * 360 / pow(2, x.level) AS east,
       x.n AS num_accidents
FROM cells x LEFT JOIN cells parent
  ON parent.level = x.level - 1 AND parent.r = floor(x.r / 2) AND parent.c = floor(x.c / 2)
WHERE (x.n <= 100 OR x.level = 20) AND (x.level = 0 OR parent.n > 100)
