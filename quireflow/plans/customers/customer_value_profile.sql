SELECT c.customer_id, c.email, count(o.purchase_id) AS order_count,
       coalesce(sum(o.total_amount), 0)::BIGINT AS ordered_amount,
       max(o.record_time) AS last_order_at,
       count(o.purchase_id) FILTER (o.purchase_id NOT IN (SELECT reference_number FROM payments))
           AS unpaid_orders,
       (SELECT count(DISTINCT record_key) FROM interactions
        WHERE event_type = 'view' AND customer_email = c.email AND customer_email <> '')
           AS view_count
FROM current_customers c LEFT JOIN placed_orders o USING (customer_id)
GROUP BY c.customer_id, c.email
