WITH dated AS (
    SELECT ip, action, event_time, event_time::DATE AS day FROM $attributable_events
), scanned AS (
    SELECT *, min(event_time) FILTER (action = 'port_scan') OVER (PARTITION BY ip, day) AS scan_at FROM dated
), tried AS (
    SELECT *, min(event_time) FILTER (action = 'login_fail' AND event_time > scan_at)
              OVER (PARTITION BY ip, day) AS fail_at
    FROM scanned
)
SELECT ip, day, scan_at, fail_at,
       min(event_time) FILTER (action = 'login_ok' AND event_time > fail_at) AS success_at,
       CASE WHEN success_at IS NOT NULL THEN 'entered'
            WHEN fail_at IS NOT NULL THEN 'tried' ELSE 'scanned' END AS stage
FROM tried
WHERE scan_at IS NOT NULL
GROUP BY ip, day, scan_at, fail_at
