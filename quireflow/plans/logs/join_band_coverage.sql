WITH candidates AS (
    SELECT 'payment' AS join_name, (p.log_partition, p.log_offset) AS record,
           abs(epoch_us(p.record_time) - epoch_us(m.record_time)) / 1e6 AS seconds_apart
    FROM purchases p LEFT JOIN payments m ON m.reference_number = p.purchase_id
    WHERE p.packet IS NULL
    UNION ALL
    SELECT 'delivery', (d.log_partition, d.log_offset),
           abs(epoch_us(d.record_time) - epoch_us(u.record_time)) / 1e6
    FROM shipments d LEFT JOIN shipments u ON u.packet = d.packet AND u.status = 'underway'
    WHERE d.status = 'delivered'
), bands AS (
    SELECT join_name, unnest([60, 300, 1800, 3600, 86400]) AS band_seconds
    FROM (VALUES ('payment'), ('delivery')) joins(join_name)
)
SELECT join_name, band_seconds, count(DISTINCT record) AS left_count,
       count(DISTINCT record) FILTER (seconds_apart <= band_seconds) AS matched_count,
       count(*) FILTER (seconds_apart <= band_seconds) AS pair_count
FROM bands LEFT JOIN candidates USING (join_name) GROUP BY ALL
