SELECT id, hotel_id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings b2 WHERE b2.id = b.id AND b2.hotel_id = b.hotel_id)) AS versions,
  max(date_time) AS last_change
FROM bookings b WHERE id IS NOT NULL AND hotel_id IS NOT NULL GROUP BY id, hotel_id HAVING count(*) >= 2
