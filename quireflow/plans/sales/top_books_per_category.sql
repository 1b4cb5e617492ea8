SELECT categories,
       row_number() OVER (PARTITION BY categories ORDER BY count(*) DESC, book_id)::INT
           AS sales_rank,
       book_id, title, count(*) AS copies
FROM (SELECT unnest(book_ids) AS book_id FROM placed_orders)
LEFT JOIN current_books USING (book_id)
WHERE book_id IS NOT NULL
GROUP BY categories, book_id, title QUALIFY sales_rank <= 10
