WITH marked AS (
    SELECT ip, action, event_time,
           event_time - INTERVAL 5 MINUTE > lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS opens
    FROM $decoded_log
    WHERE ip IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_time) AS session FROM marked
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS last_event_at, count(*) AS events,
       count(*) FILTER (action = 'login_fail') AS failures, count(*) FILTER (action = 'login_ok') AS logins
FROM numbered
GROUP BY ip, session
