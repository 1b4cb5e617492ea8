WITH spellings AS (
    SELECT *, nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                               'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM (SELECT customer_id, email, 'ever' AS held FROM crm_customers
          UNION SELECT customer_id, before_row.email, 'ever' FROM customer_changes
          UNION SELECT customer_id, after_row.email, 'ever' FROM customer_changes
          UNION SELECT customer_id, email, 'now' FROM current_customers
          UNION SELECT NULL, customer_email, 'visit' FROM interactions)
), to_erase AS (
    SELECT address FROM spellings ANTI JOIN current_customers USING (customer_id) WHERE held = 'ever'
    EXCEPT SELECT address FROM spellings WHERE held = 'now'
)
SELECT log_partition, log_offset, record_time, record_key,
       if(gone.email IS NULL, i.customer_email, NULL) AS customer_email,
       book_id, title, authors, categories, price, event_type, gone.email IS NOT NULL AS erased
FROM interactions i
LEFT JOIN (SELECT email FROM spellings SEMI JOIN to_erase USING (address) WHERE held = 'visit') gone
    ON gone.email = i.customer_email
