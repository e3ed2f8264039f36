WITH successes AS (
    SELECT ip, event_time AS success_at, lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS previous
    FROM (SELECT DISTINCT ip, event_time FROM $attributable_events WHERE action = 'login_ok')
)
SELECT ip, success_at, count(*) AS failures, min(event_time) AS first_failure_at
FROM successes JOIN $attributable_events USING (ip)
WHERE action = 'login_fail'
  AND event_time BETWEEN success_at - INTERVAL 5 MINUTE AND success_at
  AND (previous IS NULL OR event_time > previous)
GROUP BY ip, success_at
HAVING count(*) > 5
