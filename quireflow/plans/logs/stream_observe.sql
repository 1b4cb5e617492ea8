SELECT count(*) AS record_count, count(*) FILTER (packet IS NULL) AS unshipped_count,
       coalesce(sum(total_amount), 0)::BIGINT AS amount_sum,
       min(record_time) AS first_time, max(record_time) AS last_time
FROM purchases
