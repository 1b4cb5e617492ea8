WITH records AS (
    SELECT 'interactions' AS log_name, record_time, log_partition, log_offset FROM interactions
    UNION ALL SELECT 'purchases', record_time, log_partition, log_offset FROM purchases
    UNION ALL SELECT 'payments', record_time, log_partition, log_offset FROM payments
    UNION ALL SELECT 'shipments', record_time, log_partition, log_offset FROM shipments
), timed AS (
    SELECT *, max(epoch_ms(record_time)) OVER (
               PARTITION BY log_name, log_partition ORDER BY log_offset
           ) - epoch_ms(record_time) AS lateness
    FROM records
)
SELECT log_name, log_partition, count(*) AS record_count, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset, last_offset - first_offset + 1 - count(*) AS missing_offsets,
       count(*) FILTER (lateness > 0) AS late_count, max(lateness) AS max_lateness_ms
FROM timed GROUP BY log_name, log_partition
