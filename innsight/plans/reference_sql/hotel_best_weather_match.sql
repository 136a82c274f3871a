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
wgh_f AS (
  SELECT *, CAST(CAST(lat AS FLOAT) AS DOUBLE) AS gh_la, CAST(CAST(lng AS FLOAT) AS DOUBLE) AS gh_lo FROM weather
),
wgh_q AS (
  SELECT *, CASE WHEN NOT isnan(gh_la) AND NOT isnan(gh_lo) AND gh_la BETWEEN -90 AND 90 AND gh_lo BETWEEN -180 AND 180
    THEN greatest(least(floor(gh_la * 4096 / 180) + 2048, 4095), 0)::BIGINT END AS gh_latq,
    CASE WHEN NOT isnan(gh_la) AND NOT isnan(gh_lo) AND gh_la BETWEEN -90 AND 90 AND gh_lo BETWEEN -180 AND 180
    THEN greatest(least(floor(gh_lo * 8192 / 360) + 4096, 8191), 0)::BIGINT END AS gh_lngq
  FROM wgh_f
),
wgh_c AS (
  SELECT *, list_sum([((gh_lngq >> j) & 1) << (2 * j) for j in range(13)])
          + list_sum([((gh_latq >> j) & 1) << (2 * j + 1) for j in range(12)]) AS gh_code
  FROM wgh_q
),
wgh AS (
  SELECT * EXCLUDE (gh_la, gh_lo, gh_latq, gh_lngq, gh_code),
    CASE WHEN gh_code IS NOT NULL THEN array_to_string(
      [substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gh_code >> (5 * (4 - i))) & 31) + 1 AS INTEGER), 1) for i in range(5)], '')
    END AS geohash_weather
  FROM wgh_c
),
pairs AS (
  SELECT h.*, w.*,
    CASE WHEN h.geohash = w.geohash_weather THEN 5
         WHEN substr(h.geohash, 1, 4) = substr(w.geohash_weather, 1, 4) THEN 4 ELSE 3 END AS precision
  FROM repaired h JOIN wgh w
    ON substr(h.geohash, 1, 5) = substr(w.geohash_weather, 1, 5)
    OR substr(h.geohash, 1, 4) = substr(w.geohash_weather, 1, 4)
    OR substr(h.geohash, 1, 3) = substr(w.geohash_weather, 1, 3)
)
SELECT * EXCLUDE (best) FROM (SELECT *, max(precision) OVER (PARTITION BY id) AS best FROM pairs) WHERE precision = best
