WITH lasting AS (
    SELECT customer_id, since,
           if(is_present, struct_pack(email, street, house_number, zip, city, country), NULL)
               AS contact
    FROM dated_customers WHERE since < until
), turns AS (
    SELECT * FROM lasting
    QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY customer_id ORDER BY since)
), history AS (
    SELECT *, (SELECT min(record_time) FROM payments WHERE reference_number = purchase_id)
               AS paid_at
    FROM placed_orders
), cases AS (
    SELECT a.log_partition, a.log_offset, a.record_time AS alerted_at, a.purchase_id, a.customer_id,
           a.total_amount, own.total_amount::BIGINT AS placed_amount,
           count(e.purchase_id) AS earlier_orders, avg(e.total_amount) AS usual_amount,
           count(e.purchase_id) FILTER (e.paid_at IS NULL OR e.paid_at >= a.record_time)
               AS unpaid_orders
    FROM purchases a JOIN history own ON own.purchase_id = a.purchase_id
    LEFT JOIN history e ON e.customer_id = a.customer_id AND e.record_time < a.record_time
                       AND e.purchase_id <> a.purchase_id
    WHERE a.total_amount > 30000 GROUP BY ALL
), addressed AS (
    SELECT c.*, t.contact, t.since
    FROM cases c LEFT JOIN turns t ON t.customer_id = c.customer_id AND t.since <= c.alerted_at
    QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset ORDER BY t.since DESC) = 1
), browsed AS (
    SELECT *, (SELECT count(DISTINCT record_key) FROM interactions
               WHERE event_type = 'view' AND customer_email = nullif(contact.email, '')
                 AND record_time BETWEEN alerted_at - INTERVAL 24 HOUR AND alerted_at) AS recent_views
    FROM addressed
), judged AS (
    SELECT *, list_filter([
               ('unknown_customer', 40, contact IS NULL),
               ('leaves_orders_unpaid', 35,
                earlier_orders > 0 AND 2 * unpaid_orders >= earlier_orders),
               ('contact_just_changed', 30,
                contact IS NOT NULL AND since >= alerted_at - INTERVAL 24 HOUR),
               ('no_browsing', 25, recent_views = 0),
               ('unusually_large', 20, total_amount > 5 * usual_amount),
               ('raised_since_placing', 20, total_amount > 5 * placed_amount),
               ('first_order', 20, earlier_orders = 0)
           ], lambda sign: sign[3]) AS signs
    FROM browsed
)
SELECT log_partition, log_offset, alerted_at AS record_time, purchase_id, customer_id, total_amount,
       earlier_orders, unpaid_orders, recent_views, [sign[1] FOR sign IN signs] AS reasons,
       coalesce(list_sum([sign[2] FOR sign IN signs]), 0)::INT AS risk_score,
       if(risk_score >= 50, 'hold', 'release') AS decision
FROM judged
