-- Accidents per bin of precipitation_in; NULL and NaN values left out.
SELECT CAST(floor(precipitation_in / 5) * 5 AS BIGINT) AS precipitation_bin, count(*) AS num_accidents FROM accident_raw
WHERE precipitation_in IS NOT NULL AND NOT isnan(precipitation_in) GROUP BY 1 ORDER BY 1 
