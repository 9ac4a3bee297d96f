-- Rows of the labelled examples: all, per label, per hour of the time, per condition token.
WITH e AS (
  SELECT label, hour(coalesce(try_strptime(time, '%Y-%m-%d %H:%M:%S'), try_strptime(time, '%m/%d/%Y %H:%M'))) AS h, nullif(regexp_extract(condition, '(\S+)\s*$', 1), '') AS token
  FROM site_examples)
SELECT 'all' AS grouping, CAST(NULL AS VARCHAR) AS value, count(*) AS num_rows FROM e
UNION ALL SELECT 'label', CAST(label AS VARCHAR), count(*) FROM e WHERE label IS NOT NULL GROUP BY label
UNION ALL SELECT 'hour', CAST(h AS VARCHAR), count(*) FROM e WHERE h IS NOT NULL GROUP BY h
UNION ALL SELECT 'token', token, count(*) FROM e WHERE token IS NOT NULL GROUP BY token
