SELECT i.log_partition, i.log_offset, i.book_id, i.event_type, i.price AS shown_price,
       b.book_id IS NOT NULL AS book_found, b.title, b.authors, b.categories, b.price
FROM interactions i LEFT JOIN current_books b ON b.book_id = i.book_id
