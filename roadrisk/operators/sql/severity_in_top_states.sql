-- Severity mix of the 10 values of state with most rows of known severity.
WITH top AS (
  SELECT state FROM accident_raw WHERE severity IS NOT NULL AND state IS NOT NULL
  GROUP BY state ORDER BY count(*) DESC, state LIMIT 10)
SELECT severity, state, count(*) AS num_accidents FROM accident_raw
WHERE state IN (SELECT state FROM top) GROUP BY severity, state
ORDER BY severity DESC NULLS LAST, num_accidents DESC, state
