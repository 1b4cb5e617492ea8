WITH entries AS (
    SELECT file_name, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM (SELECT file_name, json_extract(TRY_CAST(body AS JSON), '$[*]') AS entries
          FROM customer_files)
)
SELECT file_name, entry_no, entry ->> 'id' AS record_key, (entry ->> 'id')::BIGINT AS customer_id,
       entry ->> 'first_name' AS firstname, entry ->> 'last_name' AS lastname,
       entry ->> 'email' AS email, entry ->> 'street' AS street, entry ->> 'number' AS house_number,
       entry ->> 'zip' AS zip, entry ->> 'city' AS city, entry ->> 'country' AS country
FROM entries
WHERE json_type(entry, 'id') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(entry ->> 'id' AS BIGINT) IS NOT NULL
  AND json_type(entry, ['first_name', 'last_name', 'email', 'street', 'number', 'zip', 'city',
                        'country']) = repeat(['VARCHAR'], 8)
