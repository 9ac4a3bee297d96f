-- Per 0.02-degree cell: rows, the first accident's coordinates and each flag's first non-null value.
WITH r AS (
  SELECT CAST(round_even(start_lat / 0.02::DOUBLE, 0) AS BIGINT) AS cell_lat,
         CAST(round_even(start_lng / 0.02::DOUBLE, 0) AS BIGINT) AS cell_lng,
         TRY_CAST(regexp_extract(id, '^A-(\d+)$', 1) AS BIGINT) AS num, *
  FROM accident_raw WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL)
SELECT cell_lat, cell_lng, count(*) AS num_accidents,
       arg_min(start_lat, (num, start_lat, start_lng)) AS first_lat,
       arg_min(start_lng, (num, start_lat, start_lng)) AS first_lng,
       arg_min(amenity, (num, amenity)) FILTER (WHERE amenity IS NOT NULL) AS amenity,
       arg_min(bump, (num, bump)) FILTER (WHERE bump IS NOT NULL) AS bump,
       arg_min(crossing, (num, crossing)) FILTER (WHERE crossing IS NOT NULL) AS crossing,
       arg_min(give_way, (num, give_way)) FILTER (WHERE give_way IS NOT NULL) AS give_way,
       arg_min(junction, (num, junction)) FILTER (WHERE junction IS NOT NULL) AS junction,
       arg_min(no_exit, (num, no_exit)) FILTER (WHERE no_exit IS NOT NULL) AS no_exit,
       arg_min(railway, (num, railway)) FILTER (WHERE railway IS NOT NULL) AS railway,
       arg_min(roundabout, (num, roundabout)) FILTER (WHERE roundabout IS NOT NULL) AS roundabout,
       arg_min(station, (num, station)) FILTER (WHERE station IS NOT NULL) AS station,
       arg_min(stop, (num, stop)) FILTER (WHERE stop IS NOT NULL) AS stop,
       arg_min(traffic_calming, (num, traffic_calming)) FILTER (WHERE traffic_calming IS NOT NULL) AS traffic_calming,
       arg_min(traffic_signal, (num, traffic_signal)) FILTER (WHERE traffic_signal IS NOT NULL) AS traffic_signal,
       arg_min(turning_loop, (num, turning_loop)) FILTER (WHERE turning_loop IS NOT NULL) AS turning_loop
FROM r GROUP BY cell_lat, cell_lng
