WITH RECURSIVE items AS (
    SELECT purchase_id, unnest(list_distinct(book_ids)) AS book_id FROM placed_orders
), subsets(purchase_id, book_set) AS (
    SELECT purchase_id, [book_id] FROM items
    UNION ALL
    SELECT s.purchase_id, list_append(s.book_set, i.book_id)
    FROM subsets s JOIN items i ON i.purchase_id = s.purchase_id AND i.book_id > s.book_set[-1]
    WHERE len(s.book_set) < 4
    QUALIFY count(*) OVER (PARTITION BY s.book_set, i.book_id) >= 3
)
SELECT book_set, len(book_set)::INT AS set_size, count(*) AS order_count
FROM subsets WHERE len(book_set) >= 2
GROUP BY book_set HAVING count(*) * 10000 >= (SELECT count(*) FROM placed_orders)
