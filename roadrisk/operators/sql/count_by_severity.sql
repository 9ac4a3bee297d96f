-- Accidents per non-null severity as stored.
SELECT severity, count(*) AS num_accidents FROM accident_raw
WHERE severity IS NOT NULL GROUP BY severity ORDER BY severity
