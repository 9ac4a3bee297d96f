-- One zone per station: that of its highest-numbered accident, ties to the smallest zone text.
SELECT airport_code, arg_min(timezone, (-TRY_CAST(regexp_extract(id, '^A-(\d+)$', 1) AS BIGINT), timezone)) AS timezone
  FROM accident_raw WHERE airport_code IS NOT NULL AND timezone IS NOT NULL GROUP BY airport_code
