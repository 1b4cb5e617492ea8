WITH placings AS (
    SELECT purchase_id, min(record_time) AS placed_at FROM purchases GROUP BY ALL
), packings AS (
    SELECT purchase_id, packet, record_time AS packed_at FROM purchases WHERE packet IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY purchase_id ORDER BY record_time DESC, log_partition DESC, log_offset DESC) = 1
), receipts AS (
    SELECT reference_number AS purchase_id, min(record_time) AS paid_at FROM payments GROUP BY ALL
), trips AS (
    SELECT packet, min(record_time) FILTER (status = 'underway') AS underway_at,
           min(record_time) FILTER (status = 'delivered') AS delivered_at,
           min(record_time) FILTER (status = 'lost') AS lost_at
    FROM shipments GROUP BY ALL
)
SELECT purchase_id,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN lost_at IS NOT NULL THEN 'lost'
            WHEN underway_at IS NOT NULL THEN 'underway' WHEN packed_at IS NOT NULL THEN 'packed'
            WHEN paid_at IS NOT NULL THEN 'paid' ELSE 'placed' END AS stage,
       packet, placed_at, paid_at, packed_at, underway_at, delivered_at, lost_at
FROM placings
LEFT JOIN packings USING (purchase_id)
LEFT JOIN receipts USING (purchase_id)
LEFT JOIN trips USING (packet)
