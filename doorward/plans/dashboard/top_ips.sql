SELECT ip, rule, count(*) AS count, max(severity) AS max_severity,
       CASE WHEN count(*) >= 20 THEN 'red' ELSE 'green' END AS status
FROM $stored_alerts
WHERE created_at BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
GROUP BY ip, rule
ORDER BY count(*) DESC, ip, rule
LIMIT 20
