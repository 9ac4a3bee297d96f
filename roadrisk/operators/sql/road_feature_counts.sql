-- False and true counts of each road-feature flag; values never seen have no row.
WITH u AS (UNPIVOT (SELECT amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop FROM accident_raw)
  ON COLUMNS(*) INTO NAME feature VALUE value)
SELECT feature, value, count(*) AS num_accidents FROM u WHERE value IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
