-- Accidents per non-null state as stored.
SELECT state, count(*) AS num_accidents FROM accident_raw
WHERE state IS NOT NULL GROUP BY state ORDER BY num_accidents DESC, state
