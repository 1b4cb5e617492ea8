WITH links AS (
    SELECT c.*, struct_pack(op, before_row, after_row, origin) AS change,
           lag(struct_pack(op, before_row, after_row, origin)) OVER arrival AS previous,
           if(row_number() OVER arrival = 1, s.image, lag(after_row) OVER arrival) AS expected
    FROM book_changes c
    LEFT JOIN (SELECT book_id, image FROM book_states WHERE log_offset IS NULL) s USING (book_id)
    WHERE op IS NOT NULL
    WINDOW arrival AS (PARTITION BY book_id ORDER BY log_offset, log_partition)
)
SELECT log_partition, log_offset, book_id, op,
       CASE WHEN change IS NOT DISTINCT FROM previous THEN 'replay'
            WHEN before_row IS NOT DISTINCT FROM expected THEN NULL
            WHEN expected IS NULL THEN 'unknown_row'
            WHEN before_row IS NULL THEN 'already_exists'
            ELSE 'stale_before' END AS problem
FROM links WHERE problem IS NOT NULL
