WITH raw AS (
  SELECT *, CASE WHEN utf8_ok AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM (SELECT *, try(decode(body)) IS NOT NULL AS utf8_ok, try(decode(body)) AS txt FROM weather_messages)
)
SELECT log_partition, log_offset, enqueued_time, body FROM raw WHERE j IS NULL
