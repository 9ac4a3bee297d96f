-- Every accident with the number of rows in its whole 0.005-degree cell.
WITH r AS (
  SELECT id, start_lat, start_lng,
         CAST(round_even(start_lat / 0.005::DOUBLE, 0) AS BIGINT) AS cell_lat,
         CAST(round_even(start_lng / 0.005::DOUBLE, 0) AS BIGINT) AS cell_lng
  FROM accident_raw WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL)
SELECT id, start_lat, start_lng, cell_lat, cell_lng,
       count(*) OVER (PARTITION BY cell_lat, cell_lng) AS cell_count
FROM r
