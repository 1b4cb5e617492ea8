WITH outcomes AS (
    SELECT * FROM shipments WHERE status IN ('delivered', 'lost')
    QUALIFY row_number() OVER (
        PARTITION BY packet ORDER BY status_ms DESC, log_partition DESC, log_offset DESC) = 1
), contents AS (
    SELECT * FROM purchases
    QUALIFY row_number() OVER (
        PARTITION BY packet, purchase_id ORDER BY log_offset DESC, log_partition DESC) = 1
)
SELECT packet, purchase_id, status_ms AS lost_ms, customer_id, total_amount
FROM outcomes LEFT JOIN contents USING (packet) WHERE status = 'lost'
