-- Accidents per non-null city as stored.
SELECT city, count(*) AS num_accidents FROM accident_raw
WHERE city IS NOT NULL GROUP BY city ORDER BY num_accidents DESC, city
