SELECT customer_email, record_time AS last_added_at, count(*) OVER cart AS item_count,
       (sum(price) OVER cart)::BIGINT AS cart_amount
FROM (SELECT *, epoch_us(record_time) + 3600000000 AS deadline FROM cart_steps)
WINDOW cart AS (PARTITION BY customer_email, cart_no
                ORDER BY record_time, log_partition, log_offset)
QUALIFY event_type = 'cart' AND coalesce(epoch_us(lead(record_time) OVER cart) > deadline, true)
    AND (SELECT epoch_us(max(record_time)) FROM interactions) > deadline
