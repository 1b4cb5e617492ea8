WITH fields AS (
    SELECT file_name, entry_no, entry -> 'id' AS id, entry -> '$.volumeInfo.title' AS title,
           nullif(entry -> '$.volumeInfo.authors', 'null') AS authors,
           nullif(entry -> '$.volumeInfo.categories', 'null') AS categories,
           nullif(entry -> '$.saleInfo.listPrice.amount', 'null') AS amount,
           nullif(unicode(entry ->> '$.volumeInfo.title'), -1) AS first_code
    FROM catalog_entries
)
SELECT file_name, entry_no, id ->> '$' AS book_id, title ->> '$' AS title,
       if(authors IS NULL, NULL, coalesce(array_to_string(authors ->> '$[*]', ', '), ''))
           AS authors,
       if(categories IS NULL, NULL, coalesce(array_to_string(categories ->> '$[*]', ', '), ''))
           AS categories,
       coalesce(
           floor((amount::VARCHAR::FLOAT * 100::FLOAT)::DOUBLE + 0.5),
           50 * if(first_code > 65535, 55296 + (first_code - 65536) // 1024, first_code)
       )::INT AS price
FROM fields
WHERE json_type(id) = 'VARCHAR' AND json_type(title) = 'VARCHAR'
  AND (authors IS NULL OR json_type(authors) = 'ARRAY'
       AND list_has_all(['VARCHAR'], json_type(authors, '$[*]')))
  AND (categories IS NULL OR json_type(categories) = 'ARRAY'
       AND list_has_all(['VARCHAR'], json_type(categories, '$[*]')))
  AND (amount IS NULL OR json_type(amount) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
