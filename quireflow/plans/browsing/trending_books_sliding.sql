WITH shares AS (
    SELECT book_id, (epoch_ms(record_time) // 300000 - unnest(range(6))) * 300000 AS start_ms
    FROM interactions WHERE event_type = 'view'
)
SELECT strftime(epoch_ms(start_ms), '%Y-%m-%d %H:%M:%S') AS window_start,
       row_number() OVER (PARTITION BY start_ms ORDER BY count(*) DESC, book_id)::INT AS view_rank,
       book_id, count(*) AS view_count
FROM shares GROUP BY start_ms, book_id QUALIFY view_rank <= 3
