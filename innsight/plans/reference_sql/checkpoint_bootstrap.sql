SELECT * FROM load_checkpoints
UNION ALL
SELECT s.tablename, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS start_time
FROM (VALUES ('bookings'), ('hotels'), ('weather'), ('weather_messages')) s(tablename)
WHERE s.tablename NOT IN (SELECT tablename FROM load_checkpoints)
