WITH wgh_f AS (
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
)
SELECT * FROM wgh
