SELECT action, sum(event_count)::BIGINT AS total
FROM $events_over_time
GROUP BY action
ORDER BY total DESC
