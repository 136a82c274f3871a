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
)
SELECT b.id, b.name, b.country, b.city, b.address, concat_ws(',', coalesce(b.name, ''), coalesce(b.address, ''), coalesce(b.city, ''), coalesce(b.country, '')) AS query, a.lat, a.lng FROM bad_hotels b LEFT JOIN best_answer a ON a.query = concat_ws(',', coalesce(b.name, ''), coalesce(b.address, ''), coalesce(b.city, ''), coalesce(b.country, ''))
