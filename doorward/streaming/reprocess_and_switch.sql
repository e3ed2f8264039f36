WITH events AS (
    SELECT ip, action, event_time FROM $archived_events
    UNION ALL
    SELECT ip, action, event_time FROM $decoded_log
), by_kind AS (
    SELECT 'failed_login_burst' AS kind, ip AS subject, event_time FROM events WHERE action = 'login_fail'
    UNION ALL
    SELECT 'blacklisted_ip', ip, event_time FROM events WHERE ip IN (SELECT ip FROM blacklist)
    UNION ALL
    SELECT 'action_count', action, event_time FROM events
), windowed AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start FROM by_kind WHERE event_time IS NOT NULL
)
SELECT kind, window_start, window_start + INTERVAL 30 SECOND AS window_end, subject, count(*) AS count,
       CASE kind WHEN 'blacklisted_ip' THEN 'high'
                 WHEN 'failed_login_burst' THEN if(count(*) > 10, 'high', 'medium') END AS severity
FROM windowed
WHERE length(subject) <= if(kind = 'action_count', 32, 64)
GROUP BY kind, window_start, subject
HAVING kind <> 'failed_login_burst' OR count(*) > 5
