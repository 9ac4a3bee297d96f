-- Accidents per non-null weather_condition as stored.
SELECT weather_condition, count(*) AS num_accidents FROM accident_raw
WHERE weather_condition IS NOT NULL GROUP BY weather_condition ORDER BY num_accidents DESC, weather_condition
