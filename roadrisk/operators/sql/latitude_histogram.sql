-- Accidents per bin of start_lat; NULL and NaN values left out.
SELECT CAST(floor(start_lat) AS BIGINT) AS lat_band, count(*) AS num_accidents FROM accident_raw
WHERE start_lat IS NOT NULL AND NOT isnan(start_lat) GROUP BY 1 ORDER BY 1 
