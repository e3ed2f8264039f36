SELECT if(event_time < TIMESTAMP '2025-03-17 12:00:00', 'summary', 'raw') AS tier, event_time::DATE AS day, ip, action,
       count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM $archived_events
GROUP BY ALL
