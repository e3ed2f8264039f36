WITH changes AS (
    SELECT ip, make_timestamp(epoch_us(effective_at)) AS changed_at, arg_max(op, update_id) AS op
    FROM (SELECT * FROM blacklist_updates UNION ALL BY NAME SELECT * FROM live_blacklist_updates) AS updates
    WHERE effective_at IS NOT NULL AND updates.op IN ('add', 'remove')
    GROUP BY ip, effective_at
), hits AS (
    SELECT event.ip, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start
    FROM (SELECT * FROM $decoded_log WHERE ip IS NOT NULL AND event_time IS NOT NULL) AS event
    ASOF LEFT JOIN changes ON event.ip = changes.ip AND event_time >= changed_at
    WHERE coalesce(op = 'add', event.ip IN (SELECT ip FROM blacklist))
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, ip,
       'blacklisted_ip' AS rule, count(*) AS count, 'high' AS severity
FROM hits
GROUP BY window_start, ip
