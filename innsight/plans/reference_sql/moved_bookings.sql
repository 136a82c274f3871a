SELECT id, list_sort(list_distinct(list(hotel_id))) AS hotel_ids, count(*) AS rows
FROM bookings GROUP BY id HAVING count(DISTINCT hotel_id) >= 2
