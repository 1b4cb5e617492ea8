SELECT 'asgard.inventory.book-raw' AS topic, book_id AS record_key, log_partition, log_offset, op,
       before_row IS NOT NULL AS has_before, after_row IS NOT NULL AS has_after,
       origin.binlog_file, origin.binlog_pos, ts_ms
FROM book_changes
UNION ALL
SELECT 'asgard.inventory.customers-raw', customer_id::VARCHAR, log_partition, log_offset, op,
       before_row IS NOT NULL, after_row IS NOT NULL, origin.binlog_file, origin.binlog_pos, ts_ms
FROM customer_changes
UNION ALL
SELECT 'asgard.inventory.book-raw', book_id, NULL, NULL, 'r', false, true, NULL, NULL, NULL
FROM inventory_books
UNION ALL
SELECT 'asgard.inventory.customers-raw', customer_id::VARCHAR, NULL, NULL, 'r', false, true,
       NULL, NULL, NULL
FROM crm_customers
