SELECT strftime(date_trunc('hour', i.record_time), '%Y-%m-%d %H:%M:%S') AS window_start, b.authors,
       count(*) AS cart_count, sum(i.price)::BIGINT AS cart_amount, avg(i.price) AS mean_price
FROM interactions i LEFT JOIN current_books b USING (book_id)
WHERE i.event_type = 'cart' GROUP BY ALL
