WITH ports AS (
    SELECT event_time::DATE AS day, action, port, count(*) AS events, count(DISTINCT ip) AS ips
    FROM $archived_events
    WHERE event_time IS NOT NULL AND port BETWEEN 1 AND 65535
      AND action IN ('login_ok', 'login_fail', 'connect', 'port_scan')
    GROUP BY 1, 2, 3
)
SELECT day, action,
       row_number() OVER (PARTITION BY day, action ORDER BY events DESC, port)::INTEGER AS position,
       port, events, ips, events / sum(events) OVER (PARTITION BY day, action) AS share
FROM ports
QUALIFY position <= 10
