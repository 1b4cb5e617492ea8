SELECT 'book' AS index_name, book_id AS doc_id,
       if(after_row IS NULL, 'delete', 'index') AS doc_action, log_offset AS doc_version,
       after_row.*, record_time AS extract_ts
FROM book_changes
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY log_offset DESC, log_partition DESC) = 1
