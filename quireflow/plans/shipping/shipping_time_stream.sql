SELECT coalesce(sum(time_to_deliver), 0)::BIGINT AS time_to_deliver, count(*) AS pair_count,
       (sum(time_to_deliver) // count(*))::BIGINT AS average_ms
FROM delivery_pairs
