SELECT purchase_id, line_no, record_time, c.email AS customer_email, book_id, title, authors,
       categories, price, 'order' AS event_type
FROM order_lines l
LEFT JOIN dated_customers c
       ON c.customer_id = l.customer_id AND c.since <= l.record_time AND l.record_time < c.until
