SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start, ip,
       count(DISTINCT port) AS ports, min(port) AS min_port, max(port) AS max_port,
       count(*) AS events, count(*) FILTER (action = 'port_scan') AS scan_events
FROM $attributable_events
WHERE port BETWEEN 1 AND 65535
GROUP BY 1, 2
HAVING count(DISTINCT port) > 10
