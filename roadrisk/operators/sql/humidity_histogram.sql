-- Accidents per bin of humidity_pct; NULL and NaN values left out.
SELECT CAST(floor((humidity_pct - 1) / 10) * 10 + 1 AS BIGINT) AS humidity_bin, count(*) AS num_accidents FROM accident_raw
WHERE humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) GROUP BY 1 ORDER BY 1 
