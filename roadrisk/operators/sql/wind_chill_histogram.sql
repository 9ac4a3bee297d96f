-- Accidents per bin of wind_chill_f; NULL and NaN values left out.
SELECT CAST(CASE WHEN wind_chill_f >= -90 AND wind_chill_f < 210 THEN floor(wind_chill_f / 10) * 10 END AS BIGINT) AS wind_chill_bin, count(*) AS num_accidents FROM accident_raw
WHERE wind_chill_f IS NOT NULL AND NOT isnan(wind_chill_f) GROUP BY 1 ORDER BY 1 NULLS FIRST
