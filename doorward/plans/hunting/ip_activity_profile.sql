WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY ip, port) AS on_port,
           count(event_time) FILTER (action = 'login_fail')
               OVER (PARTITION BY ip, time_bucket(INTERVAL 30 SECOND, event_time)) AS window_failures
    FROM $archived_events
    WHERE ip IS NOT NULL
)
SELECT ip, count(*) AS events,
       count(*) FILTER (action = 'login_ok') AS logins,
       count(*) FILTER (action = 'login_fail') AS failures,
       count(*) FILTER (action = 'port_scan') AS scans,
       count(DISTINCT port) AS ports,
       first(port ORDER BY on_port DESC, port) FILTER (port IS NOT NULL) AS top_port,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT event_time::DATE) AS active_days,
       max(window_failures) AS peak_failures,
       ip IN (SELECT ip FROM blacklist) AS blacklisted
FROM counted
GROUP BY ip
