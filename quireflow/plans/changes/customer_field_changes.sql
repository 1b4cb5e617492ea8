SELECT * FROM (
    SELECT log_partition, log_offset, unnest(json_keys(to_json(after_row))) AS field_name,
           customer_id, record_time, unnest(to_json(before_row) ->> '$.*') AS old_value,
           unnest(to_json(after_row) ->> '$.*') AS new_value
    FROM customer_changes WHERE before_row IS NOT NULL AND after_row IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
