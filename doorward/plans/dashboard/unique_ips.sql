SELECT count(DISTINCT ip) AS unique_ips,
       CASE WHEN unique_ips >= 20 THEN 'red' WHEN unique_ips >= 5 THEN 'yellow' ELSE 'green' END AS status
FROM $stored_alerts
WHERE created_at BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
