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
points AS (
  SELECT DISTINCT id, latitude, longitude FROM fixed
  WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
stations AS (
  SELECT DISTINCT lat, lng FROM weather
  WHERE NOT isnan(lat) AND NOT isnan(lng) AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
distances AS (
  SELECT p.*, s.lat AS station_lat, s.lng AS station_lng,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(s.lat - p.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - p.longitude) / 2), 2)))) AS distance_km
  FROM points p CROSS JOIN stations s
)
SELECT id, latitude, longitude, arg_min(station_lat, distance_km) AS station_lat,
  arg_min(station_lng, distance_km) AS station_lng, round(min(distance_km), 6) AS distance_km
FROM distances GROUP BY id, latitude, longitude
