-- Observations of every usable payload in F, mph, inHg and inches, local time by real zone rules.
WITH z AS (SELECT airport_code, arg_min(timezone, (-TRY_CAST(regexp_extract(id, '^A-(\d+)$', 1) AS BIGINT), timezone)) AS timezone
  FROM accident_raw WHERE airport_code IS NOT NULL AND timezone IS NOT NULL GROUP BY airport_code),
p AS (SELECT airport_code, req_day, body FROM weather_payload WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.observations') END = 'ARRAY'),
o AS (SELECT p.airport_code, p.req_day, z.timezone,
             unnest(from_json(json_extract(p.body, '$.observations'), '[{"valid_time_gmt":"BIGINT","temp":"DOUBLE","dewPt":"DOUBLE","rh":"DOUBLE","wdir_cardinal":"VARCHAR","wspd":"DOUBLE","gust":"DOUBLE","pressure":"DOUBLE","precip_hrly":"DOUBLE","wx_phrase":"VARCHAR"}]')) AS ob
      FROM p JOIN z ON p.airport_code = z.airport_code)
SELECT airport_code, req_day, CAST(timezone(timezone, to_timestamp(ob.valid_time_gmt)) AS TIMESTAMP) AS obs_time,
       ob.temp * 9::DOUBLE / 5::DOUBLE + 32::DOUBLE AS temperature, ob.dewPt * 9::DOUBLE / 5::DOUBLE + 32::DOUBLE AS dew_point,
       ob.rh AS humidity, ob.wdir_cardinal AS wind, round(ob.wspd * 0.621371::DOUBLE, 2) AS wind_speed,
       coalesce(round(ob.gust * 0.621371::DOUBLE, 2), 0::DOUBLE) AS wind_gust, round(ob.pressure * 0.02953::DOUBLE, 2) AS pressure,
       round(ob.precip_hrly / 25.4::DOUBLE, 2) AS precip_rate, ob.wx_phrase AS condition
FROM o
