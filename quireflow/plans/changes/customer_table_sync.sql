SELECT customer_id, customer_id::VARCHAR AS record_key, * EXCLUDE (customer_id)
FROM current_customers
