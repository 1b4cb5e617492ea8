SELECT country, city, count(*) AS customer_count FROM current_customers GROUP BY ALL
