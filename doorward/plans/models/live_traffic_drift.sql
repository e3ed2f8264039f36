WITH events AS (
    SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, hour(received_at) AS hour_of_day, ip, action, port
    FROM $decoded_log WHERE event_time IS NOT NULL
    UNION ALL
    SELECT NULL, hour(event_time), ip, action, port FROM $archived_events WHERE event_time IS NOT NULL
), features AS (
    SELECT hour_start, hour_of_day, unnest(['action', 'port', 'first_octet']) AS feature, unnest([
        if(action IN ('login_ok', 'login_fail', 'connect', 'port_scan'), action, 'other'),
        if(port BETWEEN 1 AND 65535, port::VARCHAR, 'other'),
        if(regexp_full_match(ip || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}'),
           split_part(ip, '.', 1), 'other')
    ]) AS value
    FROM events
), shares AS (
    SELECT *, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY hour_start, hour_of_day, feature) AS share
    FROM features
    GROUP BY hour_start, hour_of_day, feature, value
), compared AS (
    SELECT live.*, coalesce(usual.share, 0) AS usual_share, live.share - usual_share AS rise
    FROM shares AS live
    LEFT JOIN (FROM shares WHERE hour_start IS NULL) AS usual USING (hour_of_day, feature, value)
    WHERE live.hour_start IS NOT NULL
)
SELECT hour_start, feature, (sum(count) OVER mix)::BIGINT AS events, sum(greatest(rise, 0)) OVER mix AS drift,
       value AS risen, share AS risen_share, usual_share
FROM compared
WINDOW mix AS (PARTITION BY hour_start, feature)
QUALIFY row_number() OVER (mix ORDER BY rise DESC, value DESC) = 1
