-- Each address with each port that it ever scanned.
SELECT DISTINCT ip, port
FROM event_archive
WHERE action = 'port_scan' AND ip IS NOT NULL AND port BETWEEN 1 AND 65535
