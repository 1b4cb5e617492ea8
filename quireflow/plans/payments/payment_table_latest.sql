SELECT transaction_id, reference_number, epoch_ms(paid_ms) AS paid_at, amount, record_time
FROM latest_payments
