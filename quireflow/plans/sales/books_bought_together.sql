WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS basket_count
    FROM (SELECT purchase_id, unnest(list_distinct(book_ids)) AS book_id FROM placed_orders)
)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS pair_orders,
       a.basket_count AS orders_a, b.basket_count AS orders_b,
       count(*)::DOUBLE * (SELECT count(*) FROM placed_orders) / (orders_a * orders_b) AS lift
FROM items a JOIN items b ON a.purchase_id = b.purchase_id AND a.book_id < b.book_id
GROUP BY book_a, book_b, orders_a, orders_b HAVING count(*) >= 2
