-- Each copy of each order, with the book as it was when the order was placed.
SELECT l.*, b.title, b.authors, b.categories, b.price
FROM (SELECT purchase_id, customer_id, record_time,
             generate_subscripts(book_ids, 1)::INT AS line_no, unnest(book_ids) AS book_id
      FROM placed_orders) l
LEFT JOIN dated_books b
       ON b.book_id = l.book_id AND b.since <= l.record_time AND l.record_time < b.until
