SELECT * FROM current_books
