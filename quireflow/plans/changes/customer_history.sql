WITH lasting AS (
    SELECT * FROM customer_states
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, record_time ORDER BY log_partition DESC, log_offset DESC) = 1
), turns AS (
    SELECT * FROM lasting
    QUALIFY image IS DISTINCT FROM
        lag(image) OVER (PARTITION BY customer_id ORDER BY record_time NULLS FIRST)
), periods AS (
    SELECT customer_id, image, record_time AS valid_from,
           lead(record_time) OVER (PARTITION BY customer_id ORDER BY record_time NULLS FIRST)
               AS valid_to
    FROM turns
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS version_no,
       valid_from, valid_to, image.*
FROM periods WHERE image IS NOT NULL
