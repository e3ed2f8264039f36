SELECT window_start AS time, action, sum(count)::BIGINT AS event_count
FROM $stored_counts
WHERE window_start BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
GROUP BY window_start, action
ORDER BY window_start
