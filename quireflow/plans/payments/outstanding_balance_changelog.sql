WITH entries AS (
    SELECT greatest(record_time, payment_time) AS changed_at, 'paid' AS entry_kind, purchase_id,
           -(amount::BIGINT) AS delta, log_partition, log_offset, payment_partition, payment_offset
    FROM payment_matches WHERE payment_offset IS NOT NULL
    UNION ALL
    SELECT record_time, 'opened', purchase_id, total_amount, log_partition, log_offset, NULL, NULL
    FROM purchases WHERE packet IS NULL
)
SELECT row_number() OVER ledger AS entry_no, changed_at, entry_kind, purchase_id, delta,
       (sum(delta) OVER ledger)::BIGINT AS amount_outstanding
FROM entries
WINDOW ledger AS (ORDER BY changed_at, entry_kind, log_partition, log_offset, payment_partition,
                           payment_offset)
