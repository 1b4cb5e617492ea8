WITH messages AS (
    SELECT topic, record_time, TRY_CAST(payload AS JSON) AS m FROM (SELECT DISTINCT * FROM raw_messages)
), debts AS (
    SELECT record_time, m ->> 'purchaseId' AS id, TRY_CAST(m ->> 'totalAmount' AS INT) AS amount
    FROM messages
    WHERE topic = 'purchase' AND amount IS NOT NULL AND json_type(m, '$.purchaseId') = 'VARCHAR'
      AND json_type(m, '$.totalAmount') IN ('BIGINT', 'UBIGINT')
      AND json_type(m, '$.customerId') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(m ->> 'customerId' AS BIGINT) IS NOT NULL
      AND json_type(m, '$.bookIds') = 'ARRAY'
      AND list_has_all(['VARCHAR'], json_type(m, '$.bookIds[*]'))
      AND coalesce(json_type(m, '$.packet'), 'NULL') = 'NULL'
), credits AS (
    SELECT record_time, m ->> 'referenceNumber' AS id, TRY_CAST(m ->> 'amount' AS INT) AS amount
    FROM messages
    WHERE topic = 'payment' AND amount IS NOT NULL AND json_type(m, '$.transactionId') = 'VARCHAR'
      AND json_type(m, '$.referenceNumber') = 'VARCHAR'
      AND json_type(m, '$.amount') IN ('BIGINT', 'UBIGINT')
      AND json_type(m, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(m ->> 'timestamp' AS BIGINT) IS NOT NULL
)
SELECT 'TOTAL_PAYMENTS_BY_5SEC' AS topic,
       strftime(time_bucket(INTERVAL 5 SECOND, record_time), '%Y-%m-%d %H:%M:%S') AS record_key,
       sum(amount)::BIGINT AS amount
FROM credits GROUP BY ALL
UNION ALL
SELECT 'outstanding-amount', 'fixed', (
    (SELECT coalesce(sum(amount), 0) FROM debts)
    - (SELECT coalesce(sum(c.amount), 0) FROM debts d JOIN credits c USING (id)
       WHERE abs(epoch_ms(d.record_time) - epoch_ms(c.record_time)) <= 300000))::BIGINT
