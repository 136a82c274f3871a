SELECT tablename, max(start_time) AS start_time FROM load_checkpoints GROUP BY tablename
