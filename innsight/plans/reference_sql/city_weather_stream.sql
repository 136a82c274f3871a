WITH bad_hotels AS (
  SELECT * FROM hotels WHERE (latitude IS NULL OR longitude IS NULL OR contains(latitude, 'NA') OR contains(longitude, 'NA'))
),
good_hotels AS (
  SELECT * FROM hotels EXCEPT SELECT * FROM bad_hotels
),
best_answer AS (
  SELECT query, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY result_rank, lat, lng) AS rn FROM geocodes) g
  WHERE rn = 1
),
fixed AS (
  SELECT id, name, country, city, address, CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(latitude, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS latitude, CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(longitude, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS longitude
  FROM good_hotels
  UNION ALL
  SELECT b.id, b.name, b.country, b.city, b.address, a.lat AS latitude, a.lng AS longitude
  FROM bad_hotels b LEFT JOIN best_answer a ON a.query = concat_ws(',', coalesce(b.name, ''), coalesce(b.address, ''), coalesce(b.city, ''), coalesce(b.country, ''))
),
repaired_f AS (
  SELECT *, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS gh_la, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS gh_lo FROM fixed
),
repaired_q AS (
  SELECT *, CASE WHEN NOT isnan(gh_la) AND NOT isnan(gh_lo) AND gh_la BETWEEN -90 AND 90 AND gh_lo BETWEEN -180 AND 180
    THEN greatest(least(floor(gh_la * 4096 / 180) + 2048, 4095), 0)::BIGINT END AS gh_latq,
    CASE WHEN NOT isnan(gh_la) AND NOT isnan(gh_lo) AND gh_la BETWEEN -90 AND 90 AND gh_lo BETWEEN -180 AND 180
    THEN greatest(least(floor(gh_lo * 8192 / 360) + 4096, 8191), 0)::BIGINT END AS gh_lngq
  FROM repaired_f
),
repaired_c AS (
  SELECT *, list_sum([((gh_lngq >> j) & 1) << (2 * j) for j in range(13)])
          + list_sum([((gh_latq >> j) & 1) << (2 * j + 1) for j in range(12)]) AS gh_code
  FROM repaired_q
),
repaired AS (
  SELECT * EXCLUDE (gh_la, gh_lo, gh_latq, gh_lngq, gh_code),
    CASE WHEN gh_code IS NOT NULL THEN array_to_string(
      [substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gh_code >> (5 * (4 - i))) & 31) + 1 AS INTEGER), 1) for i in range(5)], '')
    END AS geohash
  FROM repaired_c
),
log AS (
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
),
readings AS (
  SELECT DISTINCT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, substr(geohash_weather, 1, 3) AS cell
  FROM log WHERE wthr_date IS NOT NULL AND avg_tmpr_c IS NOT NULL AND geohash_weather IS NOT NULL
),
numbered AS (SELECT row_number() OVER () AS reading, * FROM readings),
matched AS (
  SELECT h.country, h.city, h.id, r.reading, r.wthr_date, r.avg_tmpr_c
  FROM repaired h JOIN numbered r ON substr(h.geohash, 1, 3) = r.cell
),
once AS (SELECT DISTINCT country, city, reading, wthr_date, avg_tmpr_c FROM matched),
hotels_per_day AS (
  SELECT country, city, wthr_date, count(DISTINCT id) AS hotels FROM matched GROUP BY ALL
)
SELECT o.country, o.city, o.wthr_date, count(*) AS readings, any_value(h.hotels) AS hotels,
  avg(avg_tmpr_c) AS avg_tmpr_c, min(avg_tmpr_c) AS min_tmpr_c, max(avg_tmpr_c) AS max_tmpr_c
FROM once o JOIN hotels_per_day h ON o.country IS NOT DISTINCT FROM h.country
  AND o.city IS NOT DISTINCT FROM h.city AND o.wthr_date = h.wthr_date
GROUP BY o.country, o.city, o.wthr_date
