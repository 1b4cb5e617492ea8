WITH offers AS (
    SELECT entry ->> 'id' AS book_id, entry ->> '$.volumeInfo.title' AS title,
           floor(((entry ->> '$.saleInfo.listPrice.amount')::FLOAT * 100::FLOAT)::DOUBLE + 0.5)::INT
               AS price
    FROM catalog_entries
    WHERE json_type(entry, 'id') = 'VARCHAR' AND json_type(entry, '$.volumeInfo.title') = 'VARCHAR'
      AND json_type(entry, '$.saleInfo.listPrice.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY file_name DESC, entry_no DESC) = 1
)
SELECT book_id, coalesce(o.title, b.title) AS title, b.authors, b.categories,
       coalesce(o.price, b.price) AS price,
       CASE WHEN b.title IS NULL THEN 'insert'
            WHEN o.title <> b.title OR o.price <> b.price THEN 'update'
            ELSE 'keep' END AS merge_action
FROM inventory_books b FULL JOIN offers o USING (book_id)
