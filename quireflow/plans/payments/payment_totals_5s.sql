SELECT strftime(epoch_ms(epoch_ms(record_time) // 5000 * 5000), '%Y-%m-%d %H:%M:%S')
           AS window_start,
       sum(amount)::BIGINT AS total_amount
FROM payments GROUP BY ALL
