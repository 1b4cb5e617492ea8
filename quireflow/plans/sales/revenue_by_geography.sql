SELECT CASE grouping(order_day, country, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'day' ELSE 'all' END AS group_level,
       order_day, country, city, count(*) AS order_count,
       count(DISTINCT customer_id) AS buyer_count, sum(total_amount)::BIGINT AS revenue
FROM (SELECT *, make_timestamp(epoch_us(record_time))::DATE AS order_day FROM placed_orders)
LEFT JOIN current_customers USING (customer_id)
GROUP BY ROLLUP (order_day, country, city) HAVING count(*) > 0
