SELECT window_start, window_end, ip, rule, count, severity, id, created_at,
       count(*) OVER alert AS versions,
       min(created_at) OVER alert AS first_created_at
FROM $stored_alerts
WINDOW alert AS (PARTITION BY window_start, window_end, ip, rule)
QUALIFY row_number() OVER (alert ORDER BY count DESC, id DESC) = 1
