WITH baskets AS (
    SELECT purchase_id,
           list(struct_pack(book_id, title, authors, categories, price) ORDER BY line_no) AS books
    FROM (SELECT purchase_id, generate_subscripts(book_ids, 1) AS line_no,
                 unnest(book_ids) AS book_id
          FROM latest_orders)
    LEFT JOIN current_books USING (book_id)
    GROUP BY ALL
), reports AS (
    SELECT * FROM shipments
    QUALIFY row_number() OVER (
        PARTITION BY packet ORDER BY status_ms DESC, log_partition DESC, log_offset DESC) = 1
)
SELECT purchase_id, coalesce(books, []) AS books, packet, status, status_ms, total_amount
FROM latest_orders LEFT JOIN baskets USING (purchase_id) LEFT JOIN reports USING (packet)
