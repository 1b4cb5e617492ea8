WITH RECURSIVE numbered AS (
    SELECT purchase_id, customer_id, record_time AS placed_at, total_amount,
           coalesce(paid_at, 'infinity') AS paid_at,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY record_time, log_partition, log_offset) AS turn
    FROM placed_orders
    LEFT JOIN (SELECT reference_number AS purchase_id, min(record_time) AS paid_at
               FROM payments GROUP BY ALL) USING (purchase_id)
), accounts AS (
    SELECT DISTINCT customer_id, 0::BIGINT AS turn, 0::BIGINT AS open_orders, 0::BIGINT AS open_amount,
           '' AS decision, []::STRUCT(amount INT, paid_at TIMESTAMPTZ)[] AS accepted
    FROM numbered
    UNION ALL
    SELECT customer_id, turn, len(still_open), owed, if(owed + total_amount > 30000, 'hold', 'accept'),
           if(owed + total_amount > 30000, still_open,
              list_append(still_open, {amount: total_amount, paid_at: paid_at}))
    FROM (
        SELECT *, coalesce(list_sum([o.amount FOR o IN still_open]), 0)::BIGINT AS owed
        FROM (SELECT n.*, [o FOR o IN a.accepted IF o.paid_at > n.placed_at] AS still_open
              FROM accounts a JOIN numbered n ON n.customer_id = a.customer_id AND n.turn = a.turn + 1)
    )
)
SELECT purchase_id, customer_id, placed_at, total_amount, open_orders, open_amount, decision
FROM numbered JOIN accounts USING (customer_id, turn)
