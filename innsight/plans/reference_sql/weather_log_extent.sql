SELECT log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
  count(*) AS messages, min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued
FROM weather_messages GROUP BY log_partition
