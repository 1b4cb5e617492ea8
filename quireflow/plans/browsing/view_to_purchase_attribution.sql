WITH lines AS (
    SELECT o.purchase_id, o.record_time, nullif(c.email, '') AS email,
           unnest(list_distinct(o.book_ids)) AS book_id
    FROM placed_orders o
    LEFT JOIN dated_customers c
           ON c.customer_id = o.customer_id AND c.since <= o.record_time AND o.record_time < c.until
)
SELECT l.purchase_id, l.book_id, count(DISTINCT v.record_key) AS view_count,
       max(v.record_time) AS last_view_at
FROM lines l
LEFT JOIN interactions v
       ON v.event_type = 'view' AND v.customer_email = l.email AND v.book_id = l.book_id
      AND epoch_us(v.record_time) BETWEEN epoch_us(l.record_time) - 86400000000
                                      AND epoch_us(l.record_time)
GROUP BY ALL
