SELECT customer_id, image.*
FROM (
    SELECT * FROM customer_states
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY record_time DESC NULLS LAST, log_partition DESC, log_offset DESC) = 1
)
WHERE image IS NOT NULL
