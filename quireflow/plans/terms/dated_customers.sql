-- Each state of a customer, in force from `since` up to but excluding `until`.
SELECT customer_id, image.*, image IS NOT NULL AS is_present,
       coalesce(record_time, '-infinity') AS since,
       coalesce(lead(record_time) OVER (
           PARTITION BY customer_id ORDER BY record_time NULLS FIRST, log_partition, log_offset
       ), 'infinity') AS until
FROM customer_states
