WITH changes AS (
    SELECT ip, effective_at, arg_max(op, update_id) AS op FROM $valid_updates GROUP BY ip, effective_at
), hits AS (
    SELECT event.ip, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start
    FROM $attributable_events AS event
    ASOF LEFT JOIN changes ON event.ip = changes.ip AND event_time >= effective_at
    WHERE coalesce(op = 'add', event.ip IN (SELECT ip FROM blacklist))
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, ip,
       'blacklisted_ip' AS rule, count(*) AS count, 'high' AS severity
FROM hits
GROUP BY window_start, ip
