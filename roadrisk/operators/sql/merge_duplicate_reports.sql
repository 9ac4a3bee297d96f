-- Ids whose starts lie within 250 m and 10 minutes of each other, directly or through other ids, are one incident.
WITH RECURSIVE s AS (
  SELECT DISTINCT id, start_lat AS lat, start_lng AS lng,
         try_strptime(regexp_extract(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), '%Y-%m-%d %H:%M:%S') AS ts
  FROM accident_raw),
links AS (
  SELECT DISTINCT a.id, b.id AS other
  FROM s a JOIN s b ON b.ts BETWEEN a.ts - INTERVAL 10 MINUTE AND a.ts + INTERVAL 10 MINUTE
   AND abs(a.lat - b.lat) < 0.01
   AND 2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) <= 0.25),
reached AS (
  SELECT DISTINCT id, id AS other FROM accident_raw
  UNION
  SELECT r.id, l.other FROM reached r JOIN links l ON r.other = l.id)
SELECT id, min(other) AS incident_id, count(*) AS num_ids FROM reached GROUP BY id
