SELECT purchase_id, total_amount, coalesce(sum(price), 0)::BIGINT AS expected_amount,
       total_amount - expected_amount AS difference, count(line_no) - count(price) AS unpriced_items
FROM placed_orders LEFT JOIN order_lines USING (purchase_id)
GROUP BY purchase_id, total_amount HAVING difference <> 0 OR unpriced_items > 0
