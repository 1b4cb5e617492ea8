SELECT purchase_id, customer_id, record_time AS placed_at, count(*) OVER recent AS recent_count,
       (sum(total_amount) OVER recent)::BIGINT AS recent_amount
FROM placed_orders
WINDOW recent AS (PARTITION BY customer_id ORDER BY epoch_us(record_time)
                  RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW)
QUALIFY recent_count >= 3
