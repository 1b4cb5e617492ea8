-- Each state of a book, in force from `since` up to but excluding `until`.
SELECT book_id, image.*, coalesce(record_time, '-infinity') AS since,
       coalesce(lead(record_time) OVER (
           PARTITION BY book_id ORDER BY record_time NULLS FIRST, log_partition, log_offset
       ), 'infinity') AS until
FROM book_states
