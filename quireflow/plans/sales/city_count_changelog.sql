SELECT log_partition, log_offset,
       strftime(epoch_ms(epoch_ms(record_time) // 1800000 * 1800000), '%Y-%m-%d %H:%M:%S')
           AS window_start,
       city,
       row_number() OVER (
           PARTITION BY window_start, city ORDER BY record_time, log_partition, log_offset
       ) AS purchase_count
FROM purchases LEFT JOIN current_customers USING (customer_id)
