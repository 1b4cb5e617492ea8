SELECT delivered_partition, delivered_offset, underway_partition, underway_offset, changed_at,
       count(*) OVER so_far AS pair_count,
       (sum(p.time_to_deliver) OVER so_far)::BIGINT AS time_to_deliver,
       (sum(p.time_to_deliver) OVER so_far // count(*) OVER so_far)::BIGINT AS average_ms
FROM delivery_pairs p
WINDOW so_far AS (ORDER BY changed_at, delivered_partition, delivered_offset, underway_partition,
                           underway_offset)
