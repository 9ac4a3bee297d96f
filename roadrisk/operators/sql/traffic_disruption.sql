-- Durations per county, and the most accidents that are open at one start, each start compared with all spells.
WITH s AS (
  SELECT DISTINCT state, county, id,
         try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS a,
         try_strptime(regexp_extract(end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS b
  FROM accident_raw WHERE county IS NOT NULL),
spells AS (SELECT *, date_diff('second', a, b) / 60 AS minutes FROM s WHERE b > a),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY state, county ORDER BY minutes) AS share FROM spells),
lengths AS (
  SELECT state, county, count(*) AS n, min(minutes) FILTER (share >= 0.5) AS p50, min(minutes) FILTER (share >= 0.9) AS p90
  FROM ranked GROUP BY ALL),
moments AS (
  SELECT m.state, m.county, m.a, count(*) AS open
  FROM (SELECT DISTINCT state, county, a FROM spells) m
  JOIN spells x ON x.state = m.state AND x.county = m.county AND x.a <= m.a AND x.b > m.a GROUP BY ALL)
SELECT state, county, any_value(n) AS num_accidents, any_value(p50) AS median_minutes, any_value(p90) AS p90_minutes,
       max(open) AS max_open, arg_min(a, (-open, a)) AS max_open_from
FROM moments JOIN lengths USING (state, county) GROUP BY ALL
