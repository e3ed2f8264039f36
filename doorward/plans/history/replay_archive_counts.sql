SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 30 SECOND AS window_end,
       action, count(*) AS count
FROM $archived_events
WHERE event_time IS NOT NULL AND length(action) <= 32
GROUP BY 1, 2, 3
