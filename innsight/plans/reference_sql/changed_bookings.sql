WITH cursor AS (
  SELECT COALESCE(max(start_time), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS c FROM load_checkpoints WHERE tablename = 'bookings'
),
changes AS (
  SELECT b.* FROM bookings b, cursor WHERE b.date_time >= cursor.c
),
loadable AS (
  SELECT * FROM changes WHERE id IS NOT NULL AND hotel_id IS NOT NULL
),
kept AS (
  SELECT t.* FROM booking_target t
  WHERE NOT EXISTS (SELECT 1 FROM loadable l WHERE l.id = t.id AND l.hotel_id = t.hotel_id)
)
SELECT * FROM changes
