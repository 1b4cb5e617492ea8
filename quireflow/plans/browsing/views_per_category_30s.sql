SELECT strftime(epoch_ms(epoch_ms(record_time) // 30000 * 30000), '%Y-%m-%d %H:%M:%S')
           AS window_start,
       categories, count(*) AS num_views
FROM interactions WHERE event_type = 'view' GROUP BY ALL
