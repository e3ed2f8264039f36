-- The ten panels over the including statement's inserted, started and counted rows.
WITH panels AS (
    SELECT 'total_alerts' AS panel, count(*) AS value,
           CASE WHEN value >= 50 THEN 'red' WHEN value >= 10 THEN 'yellow' ELSE 'green' END AS status
    FROM inserted
    UNION ALL BY NAME
    SELECT 'critical_alerts' AS panel, count(*) AS value,
           CASE WHEN value >= 10 THEN 'red' WHEN value >= 1 THEN 'orange' ELSE 'green' END AS status
    FROM inserted WHERE severity = 'critical'
    UNION ALL BY NAME
    SELECT 'total_events' AS panel, sum(count)::BIGINT AS value FROM counted
    UNION ALL BY NAME
    SELECT 'unique_ips' AS panel, count(DISTINCT ip) AS value,
           CASE WHEN value >= 20 THEN 'red' WHEN value >= 5 THEN 'yellow' ELSE 'green' END AS status
    FROM inserted
    UNION ALL BY NAME
    SELECT 'alerts_over_time' AS panel, window_start AS time, severity, count(*) AS value
    FROM started GROUP BY window_start, severity
    UNION ALL BY NAME
    SELECT 'alerts_by_severity' AS panel, severity, count(*) AS value FROM inserted GROUP BY severity
    UNION ALL BY NAME
    SELECT 'events_over_time' AS panel, window_start AS time, action, sum(count)::BIGINT AS value
    FROM counted GROUP BY window_start, action
    UNION ALL BY NAME
    SELECT 'event_volume_by_action' AS panel, action, sum(count)::BIGINT AS value
    FROM counted GROUP BY action
    UNION ALL BY NAME
    (SELECT 'top_ips' AS panel, ip, rule, count(*) AS value, max_by(severity, severity_order) AS severity,
            CASE WHEN value >= 20 THEN 'red' ELSE 'green' END AS status
     FROM inserted GROUP BY ip, rule ORDER BY value DESC, ip, rule LIMIT 20)
    UNION ALL BY NAME
    (SELECT 'recent_alerts' AS panel, created_at AS time, ip, rule, severity, count AS value
     FROM inserted ORDER BY created_at DESC, ip, rule, count, severity LIMIT 50)
)
SELECT panel, time, ip, rule, severity, action, value, status FROM panels
