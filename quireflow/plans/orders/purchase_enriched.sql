SELECT log_partition, log_offset, record_time, purchase_id, total_amount,
       first_name || ' ' || last_name AS full_name, email, city, country
FROM purchases LEFT JOIN current_customers USING (customer_id)
