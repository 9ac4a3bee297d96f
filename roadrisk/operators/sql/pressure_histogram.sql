-- Accidents per bin of pressure_in; NULL and NaN values left out.
SELECT CAST(floor(pressure_in / 10) * 10 AS BIGINT) AS pressure_bin, count(*) AS num_accidents FROM accident_raw
WHERE pressure_in IS NOT NULL AND NOT isnan(pressure_in) GROUP BY 1 ORDER BY 1 
