-- Accidents per bin of wind_speed_mph; NULL and NaN values left out.
SELECT CAST(floor(wind_speed_mph / 100) * 100 AS BIGINT) AS wind_speed_bin, count(*) AS num_accidents FROM accident_raw
WHERE wind_speed_mph IS NOT NULL AND NOT isnan(wind_speed_mph) GROUP BY 1 ORDER BY 1 
