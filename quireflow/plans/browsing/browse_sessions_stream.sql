WITH gaps AS (
    SELECT *, epoch_us(record_time) - lag(epoch_us(record_time)) OVER (
               PARTITION BY customer_email ORDER BY record_time) AS gap
    FROM interactions WHERE customer_email <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (
               PARTITION BY customer_email ORDER BY record_time) AS session_no
    FROM gaps
)
SELECT customer_email, min(record_time) AS started_at, max(record_time) AS ended_at,
       count(*) AS record_count, count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'order') AS order_count
FROM numbered GROUP BY customer_email, session_no
