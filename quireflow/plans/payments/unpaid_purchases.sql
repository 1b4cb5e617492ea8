SELECT log_partition, log_offset, record_time, purchase_id, customer_id,
       total_amount::BIGINT AS amount
FROM payment_matches WHERE payment_offset IS NULL
