WITH unknown(check_name, missing_id) AS (
    SELECT 'interaction_book', book_id FROM interactions ANTI JOIN book_states USING (book_id)
    UNION ALL
    SELECT 'purchase_book', book_id
    FROM (SELECT unnest(list_distinct(book_ids)) AS book_id FROM purchases)
    ANTI JOIN book_states USING (book_id)
    UNION ALL
    SELECT 'purchase_customer', customer_id::VARCHAR
    FROM purchases ANTI JOIN customer_states USING (customer_id)
    UNION ALL
    SELECT 'payment_purchase', reference_number
    FROM payments ANTI JOIN purchases ON reference_number = purchase_id
    UNION ALL
    SELECT 'shipment_packet', packet FROM shipments ANTI JOIN purchases USING (packet)
)
SELECT check_name, missing_id, count(*) AS record_count FROM unknown GROUP BY ALL
