WITH clocked AS (
    SELECT *, max(event_time) OVER (
               ORDER BY epoch_us(delivery) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS clock
    FROM $plausible_events
    WHERE action = 'login_fail'
), totals AS (
    SELECT DISTINCT delivery, window_start, window_end, ip,
           count(*) OVER (PARTITION BY window_start, ip ORDER BY delivery) AS count
    FROM clocked
    WHERE ip IS NOT NULL AND (clock IS NULL OR window_end > clock - INTERVAL 30 SECOND)
)
SELECT delivery, window_start, window_end, ip, 'failed_login_burst' AS rule, count,
       if(count > 10, 'high', 'medium') AS severity
FROM totals
WHERE count > 5
