WITH judged AS (
    SELECT *,
           regexp_full_match(ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
               OR regexp_full_match(ip || ':', '([[:xdigit:]]{0,4}:){3,8}') AS good_ip,
           action IN ('login_ok', 'login_fail', 'connect', 'port_scan') AS good_action,
           port BETWEEN 1 AND 65535 AS good_port,
           row_number() OVER (PARTITION BY ip, action, port, ts, event_time) > 1 AS is_repeat
    FROM $archived_events
)
SELECT event_time::DATE AS day, count(*) AS events, count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (ip IS NULL) AS no_ip, count(*) FILTER (NOT good_ip) AS odd_ip,
       count(*) FILTER (action IS NULL) AS no_action, count(*) FILTER (NOT good_action) AS odd_action,
       count(*) FILTER (port IS NULL) AS no_port, count(*) FILTER (NOT good_port) AS odd_port,
       count(event_time) FILTER (good_ip AND good_action AND good_port AND NOT is_repeat) / count(*) AS sound_share
FROM judged
GROUP BY 1
