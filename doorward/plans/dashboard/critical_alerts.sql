SELECT count(*) AS critical,
       CASE WHEN count(*) >= 10 THEN 'red' WHEN count(*) >= 1 THEN 'orange' ELSE 'green' END AS status
FROM $stored_alerts
WHERE severity = 'critical' AND created_at BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
