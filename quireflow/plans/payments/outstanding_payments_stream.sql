SELECT 'unpaid' AS row_kind, log_partition, log_offset, purchase_id, customer_id,
       total_amount::BIGINT AS amount
FROM payment_matches WHERE payment_offset IS NULL
UNION ALL
SELECT 'balance', NULL, NULL, NULL, NULL,
       ((SELECT coalesce(sum(total_amount), 0) FROM purchases WHERE packet IS NULL)
        - (SELECT coalesce(sum(amount), 0) FROM payment_matches))::BIGINT
