SELECT b.title, count(*) AS view_count
FROM interactions i LEFT JOIN current_books b USING (book_id)
WHERE i.event_type = 'view' GROUP BY ALL
