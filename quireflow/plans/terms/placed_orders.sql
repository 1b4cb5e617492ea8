SELECT * FROM purchases
QUALIFY row_number() OVER (
    PARTITION BY purchase_id ORDER BY record_time, log_partition, log_offset) = 1
