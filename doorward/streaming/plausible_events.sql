-- The decoded events that are timed and not future-dated, with their window and hourly delivery.
SELECT ip, action, event_time, received_at,
       time_bucket(INTERVAL 1 HOUR, received_at) AS delivery,
       time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end
FROM $decoded_log
WHERE event_time <= received_at + INTERVAL 30 SECOND
