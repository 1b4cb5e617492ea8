SELECT log_partition, log_offset, record_time, * EXCLUDE (log_partition, log_offset, record_time)
FROM interactions ORDER BY record_time, log_partition, log_offset LIMIT 5
