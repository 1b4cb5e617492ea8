SELECT log_partition, log_offset, record_time, purchase_id, total_amount,
       first_name || ' ' || last_name AS full_name, email, city, country
FROM purchases p
LEFT JOIN dated_customers c
       ON c.customer_id = p.customer_id AND c.since <= p.record_time AND p.record_time < c.until
