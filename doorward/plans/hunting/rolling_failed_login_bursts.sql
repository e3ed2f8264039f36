WITH failures AS (
    SELECT ip, event_time, count(*) OVER (
               PARTITION BY ip ORDER BY epoch_us(event_time) RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW
           ) AS rolling
    FROM $attributable_events
    WHERE action = 'login_fail'
)
SELECT ip, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
       min(event_time) FILTER (rolling > 5) AS first_over,
       max(rolling) AS peak_count,
       if(max(rolling) > 10, 'high', 'medium') AS severity,
       count(*) AS window_count
FROM failures
GROUP BY 1, 2
HAVING max(rolling) > 5
