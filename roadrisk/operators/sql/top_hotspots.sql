-- Per request, the ten fullest 0.02-degree cells among accidents inside its box.
WITH r AS (
  SELECT q.request_id, a.start_lat, a.start_lng,
         TRY_CAST(regexp_extract(a.id, '^A-(\d+)$', 1) AS BIGINT) AS num,
         CAST(round_even(a.start_lat / 0.02::DOUBLE, 0) AS BIGINT) AS cell_lat,
         CAST(round_even(a.start_lng / 0.02::DOUBLE, 0) AS BIGINT) AS cell_lng
  FROM risk_requests q JOIN accident_raw a
    ON a.start_lat BETWEEN q.lat - 0.02::DOUBLE AND q.lat + 0.02::DOUBLE
   AND a.start_lng BETWEEN q.lng - 0.02::DOUBLE AND q.lng + 0.02::DOUBLE),
c AS (
  SELECT request_id, cell_lat, cell_lng, count(*) AS num_accidents,
         arg_min(start_lat, (num, start_lat, start_lng)) AS lat,
         arg_min(start_lng, (num, start_lat, start_lng)) AS lng
  FROM r GROUP BY request_id, cell_lat, cell_lng),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY num_accidents DESC, cell_lat, cell_lng) AS rank FROM c)
SELECT request_id, CAST(rank AS INTEGER) AS rank, cell_lat, cell_lng, lat, lng, num_accidents
FROM k WHERE rank <= 10
