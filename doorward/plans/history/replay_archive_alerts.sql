WITH counted AS (
    SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start, ip,
           count(*) AS events, count(*) FILTER (action = 'login_fail') AS failures
    FROM $attributable_events
    WHERE length(ip) <= 64
    GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, ip,
       'failed_login_burst' AS rule, failures AS count, if(failures > 10, 'high', 'medium') AS severity
FROM counted WHERE failures > 5
UNION ALL
SELECT window_start, window_start + INTERVAL 30 SECOND, ip, 'blacklisted_ip', events, 'high'
FROM counted WHERE ip IN (SELECT ip FROM blacklist)
