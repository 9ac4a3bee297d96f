-- Rows with each of the nine charted road-feature flags true.
WITH u AS (UNPIVOT (SELECT amenity, bump, crossing, give_way, junction, no_exit, railway, stop, traffic_signal FROM accident_raw)
  ON COLUMNS(*) INTO NAME feature VALUE value)
SELECT feature, count(*) FILTER (WHERE value) AS num_true FROM u GROUP BY 1 ORDER BY 1
