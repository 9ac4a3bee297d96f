-- Per request, the ten in-box rows lying in the fullest 0.005-degree cells.
WITH r AS (
  SELECT q.request_id, a.id, a.start_lat, a.start_lng,
         TRY_CAST(regexp_extract(a.id, '^A-(\d+)$', 1) AS BIGINT) AS num,
         CAST(round_even(a.start_lat / 0.005::DOUBLE, 0) AS BIGINT) AS cell_lat,
         CAST(round_even(a.start_lng / 0.005::DOUBLE, 0) AS BIGINT) AS cell_lng
  FROM risk_requests q JOIN accident_raw a
    ON a.start_lat BETWEEN q.lat - 0.02::DOUBLE AND q.lat + 0.02::DOUBLE
   AND a.start_lng BETWEEN q.lng - 0.02::DOUBLE AND q.lng + 0.02::DOUBLE),
c AS (SELECT *, count(*) OVER (PARTITION BY request_id, cell_lat, cell_lng) AS cell_count FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY cell_count DESC, num, start_lat, start_lng) AS rn FROM c)
SELECT request_id, id, start_lat, start_lng, cell_count FROM k WHERE rn <= 10
