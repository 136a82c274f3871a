WITH latest AS (
  SELECT DISTINCT b.* FROM bookings b
  JOIN (SELECT id, max(date_time) AS newest FROM bookings GROUP BY id) m
    ON b.id = m.id AND b.date_time IS NOT DISTINCT FROM m.newest
),
stays AS (
  SELECT row_number() OVER () AS stay, hotel_id,
    CASE WHEN regexp_matches(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS ci,
    CASE WHEN regexp_matches(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS co
  FROM latest WHERE hotel_id IS NOT NULL
),
nights AS (
  SELECT stay, hotel_id, unnest(generate_series(ci, co - 1, INTERVAL 1 DAY)) AS night
  FROM stays WHERE date_diff('day', ci, co) BETWEEN 1 AND 29
),
ordered AS (
  SELECT hotel_id, CAST(night AS DATE) AS night, lag(CAST(night AS DATE)) OVER (PARTITION BY hotel_id ORDER BY night) AS before
  FROM (SELECT DISTINCT hotel_id, night FROM nights)
)
SELECT hotel_id, before + 1 AS first_day, night - 1 AS last_day, CAST(night - before - 1 AS INTEGER) AS days
FROM ordered WHERE night - before > 1
