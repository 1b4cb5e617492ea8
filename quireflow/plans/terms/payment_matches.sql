-- Each unshipped purchase record with each payment within five minutes, or once with nulls.
SELECT p.*, m.log_partition AS payment_partition, m.log_offset AS payment_offset,
       m.record_time AS payment_time, m.transaction_id, m.paid_ms, m.amount
FROM purchases p
LEFT JOIN payments m
       ON m.reference_number = p.purchase_id
      AND abs(epoch_us(m.record_time) - epoch_us(p.record_time)) <= 300000000
WHERE p.packet IS NULL
