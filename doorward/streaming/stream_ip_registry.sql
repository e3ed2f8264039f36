SELECT ip, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(*) AS events, count(*) FILTER (action = 'login_fail') AS failures,
       first(action ORDER BY event_time DESC, action DESC NULLS LAST) AS last_action,
       bool_and(is_live) AS is_new
FROM (
    SELECT ip, action, event_time, false AS is_live FROM $archived_events
    UNION ALL
    SELECT ip, action, event_time, true FROM $decoded_log
)
WHERE ip IS NOT NULL AND event_time IS NOT NULL
GROUP BY ip
