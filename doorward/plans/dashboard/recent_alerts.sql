SELECT created_at, ip, rule, severity, count
FROM $stored_alerts
WHERE created_at BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
ORDER BY created_at DESC, ip, rule, count, severity
LIMIT 50
