-- Every accident with the coordinates of its exact ZIP code, or NULLs and found = false.
WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM zip_lines),
k AS (
  SELECT f[1] AS zip, TRY_CAST(trim(f[2]) AS DOUBLE) AS lat, TRY_CAST(trim(f[3]) AS DOUBLE) AS lng, line_no
  FROM p WHERE len(f) = 3),
z AS (SELECT zip, arg_max(lat, line_no) AS lat, arg_max(lng, line_no) AS lng
      FROM k WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY zip)
SELECT a.id, a.zipcode, z.lat AS zip_lat, z.lng AS zip_lng, z.zip IS NOT NULL AS found
FROM accident_raw a LEFT JOIN z ON a.zipcode = z.zip
