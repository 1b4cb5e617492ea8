WITH shipped AS (
    SELECT purchase_id, packet, record_time AS shipped_at, total_amount
    FROM purchases WHERE packet IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY purchase_id ORDER BY record_time, log_partition, log_offset) = 1
)
SELECT s.*, coalesce(sum(amount) FILTER (m.record_time <= shipped_at), 0)::BIGINT AS paid_by_then,
       coalesce(sum(amount), 0)::BIGINT AS paid_in_all
FROM shipped s LEFT JOIN latest_payments m ON m.reference_number = s.purchase_id
GROUP BY ALL HAVING paid_by_then < total_amount
