WITH timed AS (
    SELECT *, epoch_ms(record_time) // 30000 * 30000 AS start_ms,
           max(epoch_ms(record_time)) OVER (
               PARTITION BY log_partition ORDER BY log_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
    FROM interactions
)
SELECT strftime(epoch_ms(start_ms), '%Y-%m-%d %H:%M:%S') AS window_start, categories,
       count(*) AS num_views, count(*) FILTER (clock_ms >= start_ms + 30000) AS late_views,
       count(*) FILTER (clock_ms >= start_ms + 30000 + 600000) AS beyond_bound_views
FROM timed WHERE event_type = 'view'
GROUP BY ALL HAVING late_views > 0
