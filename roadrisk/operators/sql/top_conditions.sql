-- The ten most frequent weather phrases, ties by phrase.
SELECT weather_condition, count(*) AS num_accidents FROM accident_raw
WHERE weather_condition IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
