SELECT customer_email, cart_no, sha256(cart_no || ':' || customer_email) AS purchase_id,
       coalesce(list(book_id ORDER BY record_time, log_partition, log_offset)
                    FILTER (event_type = 'cart'), []) AS book_ids,
       NULL::VARCHAR AS packet,
       coalesce(sum(price) FILTER (event_type = 'cart'), 0)::BIGINT AS total_amount,
       max(record_time) FILTER (event_type = 'order') AS placed_at
FROM cart_steps GROUP BY customer_email, cart_no HAVING placed_at IS NOT NULL
