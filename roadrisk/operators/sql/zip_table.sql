-- ZIP lookup: lines of exactly three fields with numeric coordinates; the last line of a ZIP wins.
WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM zip_lines),
k AS (
  SELECT f[1] AS zip, TRY_CAST(trim(f[2]) AS DOUBLE) AS lat, TRY_CAST(trim(f[3]) AS DOUBLE) AS lng, line_no
  FROM p WHERE len(f) = 3)
SELECT zip, arg_max(lat, line_no) AS lat, arg_max(lng, line_no) AS lng, max(line_no) AS line_no
FROM k WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY zip
