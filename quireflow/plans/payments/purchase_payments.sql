SELECT log_partition, log_offset, payment_partition, payment_offset, purchase_id, customer_id,
       total_amount, transaction_id, paid_ms, amount
FROM payment_matches
