SELECT severity, count(*) AS count
FROM $stored_alerts
WHERE created_at BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
GROUP BY severity
ORDER BY count(*) DESC
