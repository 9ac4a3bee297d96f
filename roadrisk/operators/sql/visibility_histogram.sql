-- Five-mile visibility bins, '0' below 5 and '50+' from 50, in numeric order.
WITH b AS (
  SELECT CASE WHEN visibility_mi < 5 THEN 0 WHEN visibility_mi >= 50 THEN 50
              ELSE CAST(floor(visibility_mi / 5) * 5 AS BIGINT) END AS v
  FROM accident_raw WHERE visibility_mi IS NOT NULL AND NOT isnan(visibility_mi))
SELECT CASE WHEN v = 50 THEN '50+' ELSE CAST(v AS VARCHAR) END AS visibility_bin, count(*) AS num_accidents
FROM b GROUP BY v ORDER BY v
