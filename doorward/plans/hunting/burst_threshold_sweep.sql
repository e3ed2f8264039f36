WITH settings AS (
    SELECT window_seconds, unnest([3, 5, 10, 20]) AS threshold
    FROM (SELECT unnest([30, 60, 300]) AS window_seconds)
), windows AS (
    SELECT seconds, ip, count(*) AS count
    FROM (SELECT *, unnest([30, 60, 300]) AS seconds FROM $attributable_events WHERE action = 'login_fail')
    GROUP BY seconds, ip, time_bucket(to_seconds(seconds), event_time)
)
SELECT window_seconds, threshold,
       count(ip) AS alerts, count(DISTINCT ip) AS ips, coalesce(sum(count), 0)::BIGINT AS failures
FROM settings LEFT JOIN windows ON seconds = window_seconds AND count > threshold
GROUP BY window_seconds, threshold
