WITH visits AS (
  SELECT DISTINCT b.user_id, b.hotel_id FROM bookings b
  JOIN (SELECT id, max(date_time) AS newest FROM bookings GROUP BY id) m
    ON b.id = m.id AND b.date_time IS NOT DISTINCT FROM m.newest
  WHERE b.user_id IS NOT NULL AND b.hotel_id IS NOT NULL
),
guests AS (SELECT hotel_id, count(*) AS guests FROM visits GROUP BY hotel_id),
shared AS (
  SELECT a.hotel_id, b.hotel_id AS other_hotel_id, count(*) AS shared_guests
  FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.hotel_id < b.hotel_id
  GROUP BY a.hotel_id, b.hotel_id
)
SELECT s.hotel_id, s.other_hotel_id, s.shared_guests,
  s.shared_guests / CAST(g.guests + o.guests - s.shared_guests AS DOUBLE) AS similarity
FROM shared s JOIN guests g ON g.hotel_id = s.hotel_id JOIN guests o ON o.hotel_id = s.other_hotel_id
