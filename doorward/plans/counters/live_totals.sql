-- The final count of each 30-second window and action.
SELECT window_start, action, max(count) AS count
FROM $stored_counts
WHERE window_end = window_start + INTERVAL 30 SECOND
GROUP BY window_start, action
