-- Accidents inside a box of 0.02 degrees around each request point, edges inclusive.
SELECT q.request_id, a.id, a.start_lat, a.start_lng
FROM risk_requests q JOIN accident_raw a
  ON a.start_lat BETWEEN q.lat - 0.02::DOUBLE AND q.lat + 0.02::DOUBLE
 AND a.start_lng BETWEEN q.lng - 0.02::DOUBLE AND q.lng + 0.02::DOUBLE
