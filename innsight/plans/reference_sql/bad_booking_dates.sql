SELECT * FROM (
  SELECT id, hotel_id, date_time, srch_ci, srch_co,
    srch_ci IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL AS bad_ci,
    srch_co IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL AS bad_co
  FROM bookings) WHERE bad_ci OR bad_co
