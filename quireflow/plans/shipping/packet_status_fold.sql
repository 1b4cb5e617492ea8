WITH RECURSIVE reports AS (
    SELECT *, row_number() OVER (
               PARTITION BY packet ORDER BY status_ms, log_partition, log_offset) AS step
    FROM shipments
), moves(packet_state, status) AS (
    VALUES ('new', 'underway'), ('underway', 'delivered'), ('underway', 'lost')
), states(packet, step, packet_state, since_ms, accepted_count) AS (
    SELECT DISTINCT packet, 0::BIGINT, 'new', NULL::BIGINT, 0::BIGINT FROM shipments
    UNION ALL
    SELECT s.packet, min(r.step), arg_min(r.status, r.step), arg_min(r.status_ms, r.step),
           s.accepted_count + 1
    FROM states s
    JOIN moves m ON m.packet_state = s.packet_state
    JOIN reports r ON r.packet = s.packet AND r.status = m.status AND r.step > s.step
    GROUP BY s.packet, s.accepted_count
)
SELECT packet, packet_state, since_ms, accepted_count,
       report_count - accepted_count AS rejected_count
FROM states
JOIN (SELECT packet, count(*) AS report_count FROM shipments GROUP BY ALL) USING (packet)
QUALIFY step = max(step) OVER (PARTITION BY packet)
