-- Stored history with each station-day's latest usable payload in place of its stored rows.
WITH z AS (SELECT airport_code, arg_min(timezone, (-TRY_CAST(regexp_extract(id, '^A-(\d+)$', 1) AS BIGINT), timezone)) AS timezone
  FROM accident_raw WHERE airport_code IS NOT NULL AND timezone IS NOT NULL GROUP BY airport_code),
lp AS (SELECT airport_code, req_day, arg_max(body, (fetched_at, body)) AS body
       FROM weather_payload WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.observations') END = 'ARRAY' GROUP BY airport_code, req_day),
days AS (SELECT lp.airport_code, lp.req_day, lp.body, z.timezone FROM lp JOIN z ON lp.airport_code = z.airport_code),
o AS (SELECT airport_code, req_day, timezone, unnest(from_json(json_extract(body, '$.observations'), '[{"valid_time_gmt":"BIGINT","temp":"DOUBLE","dewPt":"DOUBLE","rh":"DOUBLE","wdir_cardinal":"VARCHAR","wspd":"DOUBLE","gust":"DOUBLE","pressure":"DOUBLE","precip_hrly":"DOUBLE","wx_phrase":"VARCHAR"}]')) AS ob FROM days),
s AS (SELECT DISTINCT * FROM (SELECT airport_code, req_day, try_strptime(obs_time, '%Y-%m-%d %H:%M:%S') AS obs_time, temperature, dew_point, humidity,
         wind, wind_speed, wind_gust, pressure, precip_rate, condition FROM weather_obs)),
kept AS (SELECT s.* FROM s ANTI JOIN days d ON s.airport_code = d.airport_code AND s.req_day = d.req_day)
SELECT * FROM kept
UNION ALL
SELECT airport_code, req_day, CAST(timezone(timezone, to_timestamp(ob.valid_time_gmt)) AS TIMESTAMP) AS obs_time,
       ob.temp * 9::DOUBLE / 5::DOUBLE + 32::DOUBLE AS temperature, ob.dewPt * 9::DOUBLE / 5::DOUBLE + 32::DOUBLE AS dew_point,
       ob.rh AS humidity, ob.wdir_cardinal AS wind, round(ob.wspd * 0.621371::DOUBLE, 2) AS wind_speed,
       coalesce(round(ob.gust * 0.621371::DOUBLE, 2), 0::DOUBLE) AS wind_gust, round(ob.pressure * 0.02953::DOUBLE, 2) AS pressure,
       round(ob.precip_hrly / 25.4::DOUBLE, 2) AS precip_rate, ob.wx_phrase AS condition FROM o
