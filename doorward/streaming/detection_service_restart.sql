WITH taken AS (
    SELECT *, received_at < TIMESTAMP '2025-03-31 03:00:00' AS in_first_run FROM $plausible_events
), by_kind AS (
    SELECT 'failed_login_burst' AS kind, ip AS subject, * FROM taken WHERE action = 'login_fail'
    UNION ALL
    SELECT 'blacklisted_ip', ip, * FROM taken WHERE ip IN (SELECT ip FROM blacklist)
    UNION ALL
    SELECT 'action_count', action, * FROM taken
), clocked AS (
    SELECT *, max(event_time) FILTER (in_first_run) OVER (PARTITION BY kind) AS clock FROM by_kind
)
SELECT kind, window_start, window_end, subject, count(*) AS count,
       CASE kind WHEN 'blacklisted_ip' THEN 'high'
                 WHEN 'failed_login_burst' THEN if(count(*) > 10, 'high', 'medium') END AS severity
FROM clocked
WHERE (in_first_run OR clock IS NULL OR window_end > clock - INTERVAL 30 SECOND)
  AND length(subject) <= if(kind = 'action_count', 32, 64)
GROUP BY kind, window_start, window_end, subject
HAVING kind <> 'failed_login_burst' OR count(*) > 5
