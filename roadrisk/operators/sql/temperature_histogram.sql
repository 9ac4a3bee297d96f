-- Accidents per bin of temperature_f; NULL and NaN values left out.
SELECT CAST(CASE WHEN temperature_f >= -90 AND temperature_f < 210 THEN floor(temperature_f / 10) * 10 END AS BIGINT) AS temperature_bin, count(*) AS num_accidents FROM accident_raw
WHERE temperature_f IS NOT NULL AND NOT isnan(temperature_f) GROUP BY 1 ORDER BY 1 NULLS FIRST
