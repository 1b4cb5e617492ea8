-- Every state of every book. A snapshot row has no time or position; a null image is a deletion.
SELECT book_id, after_row AS image, record_time, log_partition, log_offset FROM book_changes
UNION ALL
SELECT book_id, struct_pack(title, authors, categories, price), NULL, NULL, NULL
FROM inventory_books
