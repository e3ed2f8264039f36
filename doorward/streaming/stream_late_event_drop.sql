WITH clocked AS (
    SELECT *, max(event_time) OVER (
               ORDER BY epoch_us(delivery) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS clock
    FROM $plausible_events
)
SELECT window_start, window_end, action, count(*) AS count
FROM clocked
WHERE action IS NOT NULL AND (clock IS NULL OR window_end > clock - INTERVAL 30 SECOND)
GROUP BY window_start, window_end, action
