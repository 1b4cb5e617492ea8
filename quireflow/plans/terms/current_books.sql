SELECT book_id, image.*
FROM (
    SELECT * FROM book_states
    QUALIFY row_number() OVER (
        PARTITION BY book_id ORDER BY log_offset DESC NULLS LAST, log_partition DESC) = 1
)
WHERE image IS NOT NULL
