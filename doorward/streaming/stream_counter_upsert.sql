SELECT window_start, window_end, action, sum(count)::BIGINT AS count
FROM (
    SELECT window_start, window_end, action, max(count) AS count FROM $stored_counts GROUP BY 1, 2, 3
    UNION ALL
    SELECT * FROM $stream_action_counts
)
GROUP BY window_start, window_end, action
