WITH cursor_at AS (
  SELECT coalesce(max(start_time), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS c FROM load_checkpoints WHERE tablename = 'bookings'
),
ours AS (
  SELECT DISTINCT b.* FROM bookings b JOIN (SELECT id, hotel_id, max(date_time) AS newest FROM bookings GROUP BY ALL) m
    ON b.id = m.id AND b.hotel_id = m.hotel_id AND b.date_time IS NOT DISTINCT FROM m.newest
),
theirs AS (
  SELECT DISTINCT b.* FROM booking_target b JOIN (SELECT id, hotel_id, max(date_time) AS newest FROM booking_target GROUP BY ALL) m
    ON b.id = m.id AND b.hotel_id = m.hotel_id AND b.date_time IS NOT DISTINCT FROM m.newest
),
wrong AS (
  SELECT id, hotel_id FROM ((SELECT * FROM ours EXCEPT SELECT * FROM theirs) UNION ALL (SELECT * FROM theirs EXCEPT SELECT * FROM ours)) d
  EXCEPT
  SELECT id, hotel_id FROM bookings, cursor_at WHERE date_time >= c
)
SELECT * FROM booking_target t WHERE NOT EXISTS (SELECT 1 FROM wrong w WHERE w.id = t.id AND w.hotel_id = t.hotel_id)
UNION ALL
SELECT o.* FROM ours o JOIN wrong w ON w.id = o.id AND w.hotel_id = o.hotel_id
