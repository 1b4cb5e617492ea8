SELECT * EXCLUDE (log_partition, log_offset) FROM latest_orders
