WITH declared(topic, field, kind, required) AS (VALUES
    ('interaction', 'customerEmail', 'text', false), ('interaction', 'id', 'text', true),
    ('interaction', 'title', 'text', true), ('interaction', 'authors', 'text', false),
    ('interaction', 'categories', 'text', false), ('interaction', 'price', 'int', true),
    ('interaction', 'event', 'text', true),
    ('purchase', 'purchaseId', 'text', true), ('purchase', 'customerId', 'bigint', true),
    ('purchase', 'bookIds', 'texts', true), ('purchase', 'packet', 'text', false),
    ('purchase', 'totalAmount', 'int', true),
    ('payment', 'transactionId', 'text', true), ('payment', 'referenceNumber', 'text', true),
    ('payment', 'timestamp', 'bigint', true), ('payment', 'amount', 'int', true),
    ('shipping', 'packet', 'text', true), ('shipping', 'timestamp', 'bigint', true),
    ('shipping', 'status', 'text', true)
), checked AS (
    SELECT topic, log_partition, log_offset, payload, field,
           json_extract(TRY_CAST(payload AS JSON), '$.' || field) AS value,
           CASE WHEN coalesce(json_type(value), 'NULL') = 'NULL' THEN NOT required
                WHEN kind = 'text' THEN json_type(value) = 'VARCHAR'
                WHEN kind = 'texts' THEN json_type(value) = 'ARRAY'
                     AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
                WHEN json_type(value) NOT IN ('BIGINT', 'UBIGINT') THEN false
                WHEN kind = 'int' THEN TRY_CAST(value::VARCHAR AS INT) IS NOT NULL
                ELSE TRY_CAST(value::VARCHAR AS BIGINT) IS NOT NULL END AS fits
    FROM (SELECT DISTINCT * FROM raw_messages) JOIN declared USING (topic)
), records AS (
    SELECT topic, log_partition, log_offset,
           CASE WHEN payload IS NULL THEN 'tombstone' WHEN bool_and(fits) THEN 'ok'
                ELSE 'invalid' END AS outcome,
           if(bool_and(fits), json_group_object(field, value), NULL) AS r
    FROM checked GROUP BY topic, log_partition, log_offset, payload
)
SELECT topic, log_partition, log_offset, outcome, r ->> 'customerEmail' AS customer_email,
       r ->> 'id' AS book_id, r ->> 'title' AS title, r ->> 'authors' AS authors,
       r ->> 'categories' AS categories, (r ->> 'price')::INT AS price, r ->> 'event' AS event_type,
       r ->> 'purchaseId' AS purchase_id, (r ->> 'customerId')::BIGINT AS customer_id,
       (r -> 'bookIds')::VARCHAR[] AS book_ids, r ->> 'packet' AS packet,
       (r ->> 'totalAmount')::INT AS total_amount, r ->> 'transactionId' AS transaction_id,
       r ->> 'referenceNumber' AS reference_number, (r ->> 'timestamp')::BIGINT AS event_ms,
       (r ->> 'amount')::INT AS amount, r ->> 'status' AS status
FROM records
