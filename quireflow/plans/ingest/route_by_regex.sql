SELECT DISTINCT topic, log_partition, log_offset,
       regexp_replace(regexp_replace(topic, '^(purchase|payment)$', 'orders.\1'),
                      '^(.*)$', '\1-raw') AS routed_topic,
       record_key, payload, record_time
FROM raw_messages
