SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 30 SECOND AS window_end,
       ip, count(*) AS count, count(DISTINCT port) AS ports
FROM $decoded_log
WHERE ip IS NOT NULL AND port BETWEEN 1 AND 65535 AND event_time IS NOT NULL
GROUP BY 1, 2, 3
HAVING ports > 10
