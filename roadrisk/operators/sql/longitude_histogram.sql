-- Accidents per bin of start_lng; NULL and NaN values left out.
SELECT CAST(floor(start_lng) AS BIGINT) AS lng_band, count(*) AS num_accidents FROM accident_raw
WHERE start_lng IS NOT NULL AND NOT isnan(start_lng) GROUP BY 1 ORDER BY 1 
