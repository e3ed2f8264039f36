WITH decoded AS MATERIALIZED $decoded_log
SELECT login.msg_partition, login.msg_offset, ip, port, login.event_time AS login_at,
       count(*) AS scans, max(scan.event_time) AS last_scan_at
FROM decoded AS login JOIN decoded AS scan USING (ip, port)
WHERE login.action = 'login_ok' AND scan.action = 'port_scan'
  AND scan.event_time < login.event_time AND scan.event_time >= login.event_time - INTERVAL 10 MINUTE
GROUP BY 1, 2, 3, 4, 5
