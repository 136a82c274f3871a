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
addressed AS (
  SELECT *, concat_ws(',', coalesce(name, ''), coalesce(address, ''), coalesce(city, ''), coalesce(country, '')) AS address_text FROM repaired
),
places AS (
  SELECT known_text, min({'lat': lat, 'lng': lng}) AS place FROM (
    SELECT address_text AS known_text, latitude AS lat, longitude AS lng FROM addressed WHERE geohash IS NOT NULL
    UNION ALL
    SELECT query, lat, lng FROM best_answer WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
  ) p GROUP BY known_text
),
known AS (
  SELECT *, regexp_replace(lower(known_text), '[\s\v\x85\xa0\p{Z}]+', '', 'g') AS t,
    list_distinct([substr(t, i, 3) for i in range(1, length(t) - 1)]) AS grams FROM places
),
wanted AS (
  SELECT DISTINCT id, address_text, regexp_replace(lower(address_text), '[\s\v\x85\xa0\p{Z}]+', '', 'g') AS t,
    list_distinct([substr(t, i, 3) for i in range(1, length(t) - 1)]) AS grams FROM addressed WHERE geohash IS NULL
),
scored AS (
  SELECT w.id, w.address_text, k.known_text, k.place, len(list_intersect(w.grams, k.grams)) AS common,
    common / (len(w.grams) + len(k.grams) - common) AS score
  FROM wanted w LEFT JOIN known k ON list_has_any(w.grams, k.grams)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, address_text ORDER BY score DESC, known_text) AS rn FROM scored
)
SELECT id, address_text, known_text, place.lat AS latitude, place.lng AS longitude, coalesce(score, 0.0)::DOUBLE AS score
FROM ranked WHERE rn = 1
