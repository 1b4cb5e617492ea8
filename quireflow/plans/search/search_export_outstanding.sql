WITH entries(changed_at, delta, opened) AS (
    SELECT record_time, total_amount, 1 FROM purchases WHERE packet IS NULL
    UNION ALL
    SELECT greatest(record_time, payment_time), -(amount::BIGINT),
           if(row_number() OVER (PARTITION BY log_partition, log_offset ORDER BY payment_time) = 1,
              -1, 0)
    FROM payment_matches WHERE payment_offset IS NOT NULL
), per_second AS (
    SELECT epoch_ms(changed_at) // 1000 AS second_no, sum(delta) AS delta, sum(opened) AS opened
    FROM entries GROUP BY ALL
)
SELECT 'outstanding-amount' AS index_name, 'outstanding-amount+' || second_no AS doc_id,
       epoch_ms(second_no * 1000) AS extract_ts,
       (sum(delta) OVER (ORDER BY second_no))::BIGINT AS amount_outstanding,
       (sum(opened) OVER (ORDER BY second_no))::BIGINT AS unpaid_count
FROM per_second
