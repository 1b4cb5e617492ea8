WITH dated AS (
    SELECT *, make_timestamp(epoch_us(record_time))::DATE AS order_day,
           min(order_day) OVER (PARTITION BY customer_id) AS cohort_day
    FROM placed_orders
), cohorts AS (
    SELECT cohort_day, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_day, (order_day - cohort_day)::INT AS days_since, cohort_size,
       count(DISTINCT customer_id) AS active_buyers, sum(total_amount)::BIGINT AS revenue
FROM dated JOIN cohorts USING (cohort_day) GROUP BY ALL
