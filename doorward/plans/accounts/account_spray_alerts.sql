WITH logins AS (
    SELECT ip, account, host, action, event_time,
           time_bucket(INTERVAL 1 HOUR, make_timestamp(epoch_us(event_time))) AS window_start
    FROM account_events
    WHERE ip IS NOT NULL AND account IS NOT NULL AND event_time IS NOT NULL
), failures AS (
    SELECT *, EXISTS (
               SELECT 1 FROM logins AS later
               WHERE later.action = 'login_ok' AND later.event_time > failure.event_time
                 AND later.window_start = failure.window_start
                 AND later.ip = failure.ip AND later.account = failure.account
           ) AS got_in
    FROM logins AS failure
    WHERE action = 'login_fail'
), by_kind AS (
    SELECT 'many_accounts' AS kind, ip AS subject, account AS attempt, * FROM failures
    UNION ALL
    SELECT 'many_addresses', account, ip, * FROM failures
)
SELECT window_start, kind, subject, count(DISTINCT attempt) AS attempts,
       if(attempts > 10, 'high', 'medium') AS severity, count(*) AS failures, count(DISTINCT host) AS hosts,
       count(DISTINCT attempt) FILTER (got_in) AS succeeded
FROM by_kind
GROUP BY window_start, kind, subject
HAVING attempts > 5
