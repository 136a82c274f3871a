WITH raw AS (
  SELECT *, CASE WHEN utf8_ok AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM (SELECT *, try(decode(body)) IS NOT NULL AS utf8_ok, try(decode(body)) AS txt FROM weather_messages)
),
decoded AS (
  SELECT log_partition, log_offset, enqueued_time, CASE WHEN json_type(j, '$."lng"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."lng"') AS DOUBLE) END AS lng, CASE WHEN json_type(j, '$."lat"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."lat"') AS DOUBLE) END AS lat, CASE WHEN json_type(j, '$."avg_tmpr_f"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."avg_tmpr_f"') AS DOUBLE) END AS avg_tmpr_f, CASE WHEN json_type(j, '$."avg_tmpr_c"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."avg_tmpr_c"') AS DOUBLE) END AS avg_tmpr_c, CASE WHEN json_type(j, '$."wthr_date"') = 'VARCHAR' THEN json_extract_string(j, '$."wthr_date"') END AS wthr_date, CASE WHEN json_type(j, '$."year"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$."year"') AS INTEGER) END AS year, CASE WHEN json_type(j, '$."month"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$."month"') AS INTEGER) END AS month, CASE WHEN json_type(j, '$."day"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$."day"') AS INTEGER) END AS day FROM raw
),
dgh_f AS (
  SELECT *, CAST(CAST(lat AS FLOAT) AS DOUBLE) AS gh_la, CAST(CAST(lng AS FLOAT) AS DOUBLE) AS gh_lo FROM decoded
),
dgh_q AS (
  SELECT *, CASE WHEN NOT isnan(gh_la) AND NOT isnan(gh_lo) AND gh_la BETWEEN -90 AND 90 AND gh_lo BETWEEN -180 AND 180
    THEN greatest(least(floor(gh_la * 4096 / 180) + 2048, 4095), 0)::BIGINT END AS gh_latq,
    CASE WHEN NOT isnan(gh_la) AND NOT isnan(gh_lo) AND gh_la BETWEEN -90 AND 90 AND gh_lo BETWEEN -180 AND 180
    THEN greatest(least(floor(gh_lo * 8192 / 360) + 4096, 8191), 0)::BIGINT END AS gh_lngq
  FROM dgh_f
),
dgh_c AS (
  SELECT *, list_sum([((gh_lngq >> j) & 1) << (2 * j) for j in range(13)])
          + list_sum([((gh_latq >> j) & 1) << (2 * j + 1) for j in range(12)]) AS gh_code
  FROM dgh_q
),
dgh AS (
  SELECT * EXCLUDE (gh_la, gh_lo, gh_latq, gh_lngq, gh_code),
    CASE WHEN gh_code IS NOT NULL THEN array_to_string(
      [substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gh_code >> (5 * (4 - i))) & 31) + 1 AS INTEGER), 1) for i in range(5)], '')
    END AS geohash_weather
  FROM dgh_c
)
SELECT * EXCLUDE (enqueued_time) FROM dgh
