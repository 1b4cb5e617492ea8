SELECT * FROM payments
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY log_offset DESC, log_partition DESC) = 1
