SELECT * FROM bookings WHERE id IS NOT NULL AND hotel_id IS NOT NULL
UNION ALL
SELECT t.* FROM booking_target t WHERE NOT EXISTS (
  SELECT 1 FROM bookings b WHERE b.id = t.id AND b.hotel_id = t.hotel_id)
