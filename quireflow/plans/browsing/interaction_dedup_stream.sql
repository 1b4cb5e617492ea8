SELECT * EXCLUDE (log_partition, log_offset) FROM original_interactions
