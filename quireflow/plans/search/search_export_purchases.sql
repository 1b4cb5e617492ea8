SELECT 'purchase_enriched' AS index_name,
       concat_ws('+', 'PURCHASE_ENRICHED', log_partition, log_offset) AS doc_id, purchase_id,
       total_amount, first_name || ' ' || last_name AS full_name, email, city, country,
       record_time AS extract_ts
FROM purchases LEFT JOIN current_customers USING (customer_id)
