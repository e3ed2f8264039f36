SELECT sum(count)::BIGINT AS total_events
FROM $stored_counts
WHERE window_start BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
