SELECT *, CASE WHEN date_time IS NULL THEN 'null_cursor' ELSE 'null_key' END AS reason FROM bookings WHERE date_time IS NULL OR id IS NULL OR hotel_id IS NULL
