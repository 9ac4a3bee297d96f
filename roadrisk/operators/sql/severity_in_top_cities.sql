-- Severity mix of the 20 values of city with most rows of known severity.
WITH top AS (
  SELECT city FROM accident_raw WHERE severity IS NOT NULL AND city IS NOT NULL
  GROUP BY city ORDER BY count(*) DESC, city LIMIT 20)
SELECT severity, city, count(*) AS num_accidents FROM accident_raw
WHERE city IN (SELECT city FROM top) GROUP BY severity, city
ORDER BY severity DESC NULLS LAST, num_accidents DESC, city
