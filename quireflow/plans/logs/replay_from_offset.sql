SELECT log_partition, log_offset, record_time, * EXCLUDE (log_partition, log_offset, record_time)
FROM interactions
QUALIFY log_offset >= min(log_offset) FILTER (record_time >= TIMESTAMPTZ '2024-03-04 00:00:00+00')
    OVER (PARTITION BY log_partition)
