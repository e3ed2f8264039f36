-- The rows that the live job appends to both tables when the log comes in hourly deliveries.
WITH by_kind AS (
    SELECT 'failed_login_burst' AS kind, ip AS subject, * FROM $plausible_events WHERE action = 'login_fail'
    UNION ALL
    SELECT 'blacklisted_ip', ip, * FROM $plausible_events WHERE ip IN (SELECT ip FROM blacklist)
    UNION ALL
    SELECT 'action_count', action, * FROM $plausible_events
), clocked AS (
    SELECT *, max(event_time) OVER (
               PARTITION BY kind ORDER BY epoch_us(delivery) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS clock
    FROM by_kind
), totals AS (
    SELECT delivery, kind, window_start, window_end, subject,
           (sum(count(*)) OVER (PARTITION BY kind, window_start, subject ORDER BY delivery))::BIGINT AS count
    FROM clocked
    WHERE (clock IS NULL OR window_end > clock - INTERVAL 30 SECOND)
      AND length(subject) <= if(kind = 'action_count', 32, 64)
    GROUP BY delivery, kind, window_start, window_end, subject
)
SELECT *, CASE kind WHEN 'blacklisted_ip' THEN 'high'
                    WHEN 'failed_login_burst' THEN if(count > 10, 'high', 'medium') END AS severity
FROM totals
WHERE kind <> 'failed_login_burst' OR count > 5
