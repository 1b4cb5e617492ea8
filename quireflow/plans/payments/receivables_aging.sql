WITH debts AS (
    SELECT total_amount - (SELECT coalesce(sum(amount), 0) FROM latest_payments m
                           WHERE m.reference_number = o.purchase_id) AS owed,
           (SELECT epoch_us(max(record_time)) FROM purchases)
               - (SELECT epoch_us(min(record_time)) FROM purchases p
                  WHERE p.purchase_id = o.purchase_id) AS age
    FROM latest_orders o
)
SELECT (age // 86400000000)::INT AS age_days, count(*) AS order_count,
       sum(owed)::BIGINT AS amount_due
FROM debts WHERE owed > 0 GROUP BY ALL
