SELECT strftime(epoch_ms(epoch_ms(record_time) // 1800000 * 1800000), '%Y-%m-%d %H:%M:%S')
           AS window_start,
       city, count(*) AS purchase_count
FROM purchases LEFT JOIN current_customers USING (customer_id) GROUP BY ALL
