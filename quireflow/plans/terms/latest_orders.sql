SELECT * FROM purchases
QUALIFY row_number() OVER (
    PARTITION BY purchase_id ORDER BY log_offset DESC, log_partition DESC) = 1
