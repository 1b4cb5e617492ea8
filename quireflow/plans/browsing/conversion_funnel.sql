WITH journeys AS (
    SELECT * FROM interactions WHERE event_type = 'view' AND customer_email <> ''
    QUALIFY row_number() OVER (
        PARTITION BY customer_email, book_id ORDER BY record_time, log_partition, log_offset) = 1
), steps AS (
    SELECT categories,
           (SELECT min(c.record_time) FROM interactions c
            WHERE c.event_type = 'cart' AND c.customer_email = j.customer_email
              AND c.book_id = j.book_id AND c.record_time >= j.record_time) AS carted_at,
           (SELECT max(o.record_time) FROM interactions o
            WHERE o.event_type = 'order' AND o.customer_email = j.customer_email) AS last_checkout
    FROM journeys j
)
SELECT categories, count(*) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (last_checkout >= carted_at) AS ordered
FROM steps GROUP BY ALL
