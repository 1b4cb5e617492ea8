SELECT purchase_id, customer_id, packet, total_amount,
       first_name || ' ' || last_name AS full_name, email, city, country
FROM latest_orders LEFT JOIN current_customers USING (customer_id)
