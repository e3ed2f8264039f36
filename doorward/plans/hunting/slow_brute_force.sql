WITH failed AS (
    SELECT ip, event_time, event_time::DATE AS day, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
           count(*) OVER (PARTITION BY ip, time_bucket(INTERVAL 30 SECOND, event_time)) AS in_window
    FROM $attributable_events
    WHERE action = 'login_fail'
), entered AS (
    SELECT ip, event_time::DATE AS day FROM $attributable_events WHERE action = 'login_ok'
)
SELECT ip, day, count(*) AS failures, count(DISTINCT window_start) AS windows,
       min(event_time) AS first_failure_at, max(event_time) AS last_failure_at
FROM failed ANTI JOIN entered USING (ip, day)
GROUP BY ip, day
HAVING count(*) > 20 AND max(in_window) <= 5
