-- Local Getis-Ord score of every 0.02-degree cell over itself and the cells with accidents around it.
WITH cells AS (
  SELECT CAST(round_even(start_lat / 0.02::DOUBLE, 0) AS BIGINT) AS cell_lat,
         CAST(round_even(start_lng / 0.02::DOUBLE, 0) AS BIGINT) AS cell_lng, count(*) AS num_accidents
  FROM accident_raw WHERE NOT isnan(start_lat) AND NOT isnan(start_lng) GROUP BY ALL),
whole AS (SELECT count(*)::DOUBLE AS n, avg(num_accidents) AS m, stddev_pop(num_accidents) AS s FROM cells),
around AS (
  SELECT a.cell_lat, a.cell_lng, a.num_accidents, sum(b.num_accidents)::BIGINT AS num_nearby, count(*) AS w
  FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lng - b.cell_lng) <= 1
  GROUP BY ALL)
SELECT cell_lat, cell_lng, num_accidents, num_nearby,
       (num_nearby - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score
FROM around, whole WHERE z_score >= 2.58
