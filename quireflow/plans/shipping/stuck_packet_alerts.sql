SELECT packet, min(record_time) FILTER (status = 'underway') AS underway_at,
       min(record_time) FILTER (status IN ('delivered', 'lost')) AS resolved_at
FROM shipments GROUP BY packet
HAVING (resolved_at IS NULL OR epoch_us(resolved_at) > epoch_us(underway_at) + 300000000)
   AND (SELECT epoch_us(max(record_time)) FROM shipments) > epoch_us(underway_at) + 300000000
