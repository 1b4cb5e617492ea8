SELECT log_partition, log_offset, record_time, purchase_id, customer_id, book_ids, packet,
       total_amount
FROM purchases WHERE total_amount > 30000
