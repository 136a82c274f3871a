WITH starts AS (
  SELECT DISTINCT start_time AS t FROM load_checkpoints WHERE tablename = 'bookings'
),
tagged AS (
  SELECT b.*, (SELECT max(t) FROM starts WHERE t <= b.date_time) AS iv
  FROM bookings b WHERE b.id IS NOT NULL AND b.hotel_id IS NOT NULL
)
SELECT * EXCLUDE (iv, latest) FROM (
  SELECT *, max(iv) OVER (PARTITION BY id, hotel_id) AS latest FROM tagged WHERE iv IS NOT NULL)
WHERE iv = latest
