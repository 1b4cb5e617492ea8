-- Additions and checkouts, each with the number of the visitor's earlier checkouts.
SELECT *, count(*) FILTER (event_type = 'order') OVER (
           PARTITION BY customer_email ORDER BY record_time, log_partition, log_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cart_no
FROM original_interactions
WHERE customer_email <> '' AND event_type IN ('cart', 'order')
