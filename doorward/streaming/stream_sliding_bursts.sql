WITH windowed AS (
    SELECT ip, time_bucket(INTERVAL 30 SECOND, event_time) - to_seconds(unnest([0, 30])) AS window_start
    FROM $decoded_log
    WHERE action = 'login_fail' AND ip IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, ip,
       'failed_login_burst' AS rule, count(*) AS count, if(count(*) > 10, 'high', 'medium') AS severity
FROM windowed
GROUP BY window_start, ip
HAVING count(*) > 5
