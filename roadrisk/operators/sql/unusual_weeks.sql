-- Weeks that exceed the median of the 52 weeks before by five median absolute deviations (at least 1 each).
WITH s AS (
  SELECT state, county, id,
         try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts
  FROM accident_raw WHERE county IS NOT NULL),
weekly AS (
  SELECT state, county, CAST(date_trunc('week', ts) AS DATE) AS week, count(DISTINCT id) AS n
  FROM s WHERE ts IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT w.* FROM weekly w JOIN (SELECT state, county, min(week) AS first FROM weekly GROUP BY ALL) f
    ON f.state = w.state AND f.county = w.county AND w.week - 364 >= f.first),
earlier AS (
  SELECT j.state, j.county, j.week, j.n, coalesce(b.n, 0) AS before
  FROM judged j CROSS JOIN range(1, 53) back(i)
  LEFT JOIN weekly b ON b.state = j.state AND b.county = j.county AND b.week = j.week - CAST(7 * i AS INTEGER)),
medians AS (SELECT *, median(before) OVER (PARTITION BY state, county, week) AS m FROM earlier)
SELECT state, county, week, n AS num_accidents, any_value(m)::DOUBLE AS median, median(abs(before - m))::DOUBLE AS mad
FROM medians GROUP BY state, county, week, n
HAVING n - any_value(m) >= 5 * greatest(median(abs(before - m)), 1)
