WITH lasting AS (
    SELECT book_id, image.price, record_time FROM book_states
    QUALIFY row_number() OVER (
        PARTITION BY book_id, record_time ORDER BY log_partition DESC, log_offset DESC) = 1
), turns AS (
    SELECT * FROM lasting
    QUALIFY price IS DISTINCT FROM
        lag(price) OVER (PARTITION BY book_id ORDER BY record_time NULLS FIRST)
), spans AS (
    SELECT book_id, price, record_time AS valid_from,
           lead(record_time) OVER (PARTITION BY book_id ORDER BY record_time NULLS FIRST)
               AS valid_to
    FROM turns
), periods AS (
    SELECT book_id,
           row_number() OVER (PARTITION BY book_id ORDER BY valid_from NULLS FIRST) AS period_no,
           price, valid_from, valid_to
    FROM spans WHERE price IS NOT NULL
)
SELECT p.*, count(*) FILTER (i.event_type = 'view') AS view_count,
       count(*) FILTER (i.event_type = 'cart') AS cart_count
FROM periods p
LEFT JOIN interactions i
       ON i.book_id = p.book_id AND i.record_time >= coalesce(p.valid_from, '-infinity')
      AND i.record_time < coalesce(p.valid_to, 'infinity')
GROUP BY ALL
