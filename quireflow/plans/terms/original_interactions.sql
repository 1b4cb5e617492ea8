SELECT * FROM interactions
QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY record_time, log_partition, log_offset) = 1
