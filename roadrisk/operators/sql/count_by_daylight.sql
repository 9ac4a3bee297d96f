-- Accidents per non-null sunrise_sunset as stored.
SELECT sunrise_sunset, count(*) AS num_accidents FROM accident_raw
WHERE sunrise_sunset IS NOT NULL GROUP BY sunrise_sunset ORDER BY sunrise_sunset
