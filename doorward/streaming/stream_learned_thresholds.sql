WITH past AS (
    SELECT ip, count(*) AS count
    FROM $attributable_events
    WHERE action = 'login_fail'
    GROUP BY ip, time_bucket(INTERVAL 30 SECOND, event_time)
), learned AS (
    SELECT ip, list(count ORDER BY count)[(99 * count(*) + 99) // 100] AS percentile
    FROM past GROUP BY ip HAVING count(*) >= 20
), live AS (
    SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start, ip, count(*) AS count
    FROM $decoded_log
    WHERE action = 'login_fail' AND ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, ip, count,
       greatest(percentile, 5) AS threshold
FROM live LEFT JOIN learned USING (ip)
WHERE count > threshold
