WITH nearby AS (
    SELECT alert.*, action, port,
           event_time >= window_start - INTERVAL 5 MINUTE AND event_time < window_start AS is_before,
           event_time >= window_start AND event_time < window_end AS is_during,
           event_time >= window_end AND event_time < window_end + INTERVAL 5 MINUTE AS is_after
    FROM (SELECT DISTINCT window_start, window_end, ip, rule FROM $stored_alerts) AS alert
    LEFT JOIN $archived_events AS event
      ON event.ip = alert.ip
     AND event_time >= least(window_start, window_end) - INTERVAL 5 MINUTE
     AND event_time < greatest(window_start, window_end) + INTERVAL 5 MINUTE
)
SELECT window_start, window_end, ip, rule,
       count(*) FILTER (is_before) AS events_before,
       count(*) FILTER (is_during) AS events_during,
       count(*) FILTER (is_during AND action = 'login_fail') AS failures_during,
       count(DISTINCT port) FILTER (is_during) AS ports_during,
       count(*) FILTER (is_after AND action = 'login_ok') AS logins_after
FROM nearby
GROUP BY window_start, window_end, ip, rule
