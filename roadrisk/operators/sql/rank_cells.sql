-- 0.001-degree cells whose rank (cells with at least their count) is at most ten.
WITH c AS (
  SELECT CAST(round(start_lat / 0.001::DOUBLE) AS BIGINT) AS cell_lat,
         CAST(round(start_lng / 0.001::DOUBLE) AS BIGINT) AS cell_lng, count(*) AS num_accidents
  FROM accident_raw WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, count(*) OVER (ORDER BY num_accidents DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rank FROM c)
SELECT cell_lat, cell_lng, num_accidents, rank FROM r WHERE rank <= 10
