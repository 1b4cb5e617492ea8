SELECT d.log_partition AS delivered_partition, d.log_offset AS delivered_offset,
       u.log_partition AS underway_partition, u.log_offset AS underway_offset,
       d.packet, d.status_ms - u.status_ms AS time_to_deliver,
       greatest(d.record_time, u.record_time) AS changed_at
FROM shipments d JOIN shipments u ON u.packet = d.packet
WHERE d.status = 'delivered' AND u.status = 'underway'
  AND abs(epoch_us(d.record_time) - epoch_us(u.record_time)) <= 300000000
