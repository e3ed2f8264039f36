SELECT time,
       sum(event_count) FILTER (action = 'login_ok')::BIGINT AS login_ok,
       sum(event_count) FILTER (action = 'login_fail')::BIGINT AS login_fail,
       sum(event_count) FILTER (action = 'connect')::BIGINT AS "connect",
       sum(event_count) FILTER (action = 'port_scan')::BIGINT AS port_scan,
       sum(event_count) FILTER (
           action NOT IN ('login_ok', 'login_fail', 'connect', 'port_scan')
       )::BIGINT AS other
FROM $events_over_time
GROUP BY time
