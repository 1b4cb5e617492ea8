SELECT log_partition, log_offset, record_time, r ->> 'databaseName' AS database_name,
       row_number() OVER (
           PARTITION BY database_name ORDER BY record_time, log_partition, log_offset) AS change_no,
       r ->> 'ddl' AS ddl, r ->> '$.source.file' AS binlog_file,
       (r ->> '$.source.pos')::BIGINT AS binlog_pos
FROM (SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS r
      FROM raw_messages WHERE topic = 'schema-changes')
WHERE json_type(r, ['$.databaseName', '$.ddl', '$.source.file']) = repeat(['VARCHAR'], 3)
  AND json_type(r, '$.source.pos') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(r ->> '$.source.pos' AS BIGINT) IS NOT NULL
