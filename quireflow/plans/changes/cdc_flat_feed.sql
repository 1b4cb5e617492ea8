SELECT 'asgard.inventory.book' AS messagetopic, book_id AS record_key, log_partition, log_offset,
       'Debezium CDC from MySQL on asgard' AS messagesource, image.*
FROM book_states WHERE image IS NOT NULL
UNION ALL BY NAME
SELECT 'asgard.inventory.customers' AS messagetopic, customer_id::VARCHAR AS record_key,
       log_partition, log_offset, 'Debezium CDC from MySQL on asgard' AS messagesource, image.*
FROM customer_states WHERE image IS NOT NULL
