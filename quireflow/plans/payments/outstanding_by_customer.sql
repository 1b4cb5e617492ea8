WITH debts AS (
    SELECT customer_id, purchase_id, total_amount, record_time, log_partition, log_offset,
           sum(amount) AS paid
    FROM payment_matches GROUP BY ALL
)
SELECT customer_id, sum(total_amount - coalesce(paid, 0))::BIGINT AS amount_outstanding,
       coalesce(sum(total_amount) FILTER (paid IS NULL), 0)::BIGINT AS unpaid_amount,
       coalesce(list(purchase_id ORDER BY record_time, log_partition, log_offset)
                    FILTER (paid IS NULL), []) AS unpaid_purchase_ids
FROM debts GROUP BY ALL
