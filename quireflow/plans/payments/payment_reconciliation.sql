SELECT coalesce(o.purchase_id, m.reference_number) AS reference, total_amount,
       count(amount) AS payment_count, coalesce(sum(amount), 0)::BIGINT AS paid_amount,
       CASE WHEN total_amount IS NULL THEN 'no_order' WHEN paid_amount = total_amount THEN 'settled'
            WHEN payment_count = 0 THEN 'unpaid' WHEN paid_amount < total_amount THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
FROM latest_orders o FULL JOIN latest_payments m ON m.reference_number = o.purchase_id
GROUP BY reference, total_amount
