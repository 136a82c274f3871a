WITH bk AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS ci FROM bookings
),
idle AS (
  SELECT * EXCLUDE (ci),
    CAST(COALESCE(date_diff('day',
      lag(ci) OVER (PARTITION BY hotel_id ORDER BY ci NULLS FIRST, id, date_time NULLS FIRST), ci), 0) AS INTEGER) AS idle_days
  FROM bk
),
valid AS (
  SELECT * FROM idle WHERE idle_days BETWEEN 2 AND 30
)
SELECT * FROM idle
