SELECT window_start AS time, severity, count(*) AS alert_count
FROM $stored_alerts
WHERE window_start BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
GROUP BY window_start, severity
ORDER BY window_start
