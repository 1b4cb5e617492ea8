SELECT customer_email, cart_no,
       list(book_id ORDER BY record_time, log_partition, log_offset) FILTER (event_type = 'cart')
           AS book_ids,
       sum(price) FILTER (event_type = 'cart')::BIGINT AS cart_amount,
       min(record_time) FILTER (event_type = 'cart') AS opened_at,
       max(record_time) FILTER (event_type = 'order') AS closed_at
FROM cart_steps GROUP BY ALL HAVING opened_at IS NOT NULL
