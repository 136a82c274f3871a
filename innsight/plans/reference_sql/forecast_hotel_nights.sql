WITH latest AS (
  SELECT DISTINCT b.* FROM bookings b
  JOIN (SELECT id, max(date_time) AS newest FROM bookings GROUP BY id) m
    ON b.id = m.id AND b.date_time IS NOT DISTINCT FROM m.newest
),
stays AS (
  SELECT id, hotel_id,
    CASE WHEN regexp_matches(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS ci,
    CASE WHEN regexp_matches(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS co
  FROM latest WHERE hotel_id IS NOT NULL
),
booked AS (SELECT id, CAST(min(date_time) AS DATE) AS booked_on FROM bookings GROUP BY id HAVING min(date_time) IS NOT NULL),
today AS (SELECT CAST(max(date_time) AS DATE) AS d FROM bookings),
nights AS (
  SELECT hotel_id, booked_on, CAST(unnest(generate_series(ci, co - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM stays JOIN booked USING (id) WHERE date_diff('day', ci, co) BETWEEN 1 AND 29
),
days AS (
  SELECT hotel_id, d, CAST(unnest(range(1, 91)) AS INTEGER) AS k
  FROM (SELECT DISTINCT hotel_id, d FROM nights, today WHERE night >= d - 364)
)
SELECT y.hotel_id, y.d + y.k AS stay_date, count(*) FILTER (n.night = y.d + y.k) AS booked,
  count(*) FILTER (n.night BETWEEN y.d - 364 AND y.d AND n.night - n.booked_on < y.k) / 365.0::DOUBLE AS pickup,
  count(*) FILTER (n.night = y.d + y.k)
    + count(*) FILTER (n.night BETWEEN y.d - 364 AND y.d AND n.night - n.booked_on < y.k) / 365.0::DOUBLE AS forecast_nights
FROM days y JOIN nights n USING (hotel_id) GROUP BY y.hotel_id, y.d, y.k
