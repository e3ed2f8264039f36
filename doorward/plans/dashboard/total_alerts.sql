SELECT count(*) AS total_alerts,
       CASE WHEN count(*) >= 50 THEN 'red' WHEN count(*) >= 10 THEN 'yellow' ELSE 'green' END AS status
FROM $stored_alerts
WHERE created_at BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
