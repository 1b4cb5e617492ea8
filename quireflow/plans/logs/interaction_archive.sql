SELECT make_timestamp(epoch_us(record_time))::DATE AS record_day, log_partition,
       count(*) AS record_count, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       sum(price)::BIGINT AS price_sum
FROM interactions GROUP BY ALL
