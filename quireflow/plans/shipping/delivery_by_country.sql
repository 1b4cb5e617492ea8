WITH owners AS (
    SELECT * FROM purchases
    QUALIFY row_number() OVER (
        PARTITION BY packet ORDER BY record_time, log_partition, log_offset) = 1
)
SELECT c.country, count(*) AS pair_count, sum(p.time_to_deliver)::BIGINT AS time_to_deliver,
       (sum(p.time_to_deliver) // count(*))::BIGINT AS average_ms
FROM delivery_pairs p
LEFT JOIN owners o USING (packet)
LEFT JOIN dated_customers c
       ON c.customer_id = o.customer_id AND c.since <= o.record_time AND o.record_time < c.until
GROUP BY c.country
